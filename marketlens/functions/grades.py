"""Analyst grade labels and their scores.

The scores must match the research convention exactly and labels compare case-sensitively:
any other label (``BUY``, ``Buy `` with a space, ``Strong Sell``, ``Unrated``, the empty
string) scores NULL.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import col

# Grade label -> score, from most positive to most negative.
GRADE_SCORES = {
    "Strong Buy": 3, "Top Pick": 3,
    "Buy": 2, "Market Outperform": 2, "Long-Term Buy": 2,
    "Outperform": 1, "Overweight": 1, "Positive": 1, "Accumulate": 1,
    "Neutral": 0, "Hold": 0, "Hold Neutral": 0, "Market Perform": 0, "Sector Perform": 0,
    "Peer Perform": 0, "Perform": 0, "Equal-Weight": 0, "Equal-weight": 0, "Sector Weight": 0,
    "In-Line": 0, "Mixed": 0, "Average": 0,
    "Underperform": -1, "Underweight": -1,
    "Reduce": -2, "Negative": -2,
    "Sell": -3,
}

# The four grades compared in the hypothesis tests and distribution reports.
TEST_GRADES = ["Buy", "Neutral", "Hold", "Sell"]

# Grades counted as sell-side recommendations in the most-rated report.
SELL_GRADES = ["Sell", "Underweight", "Underperform"]


def grade_score(c: str | Column) -> Column:
    """Integer score of a grade label; NULL for unmapped labels and NULL."""
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in GRADE_SCORES.items()))
    return F.try_element_at(mapping, col(c)).cast("int")


def grade_category(avg: str | Column) -> Column:
    """'Buy' for a mean score >= 1, 'Sell' for <= -0.5, else 'Neutral' (NULL too)."""
    a = col(avg)
    return F.when(a >= 1, F.lit("Buy")).when(a <= -0.5, F.lit("Sell")).otherwise(F.lit("Neutral"))
