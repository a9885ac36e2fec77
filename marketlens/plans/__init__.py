"""End-to-end jobs (``jobs``) and one function per named query (``queries``)."""
