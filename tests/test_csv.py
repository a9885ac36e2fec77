from marketlens.sources import feeds, schemas
from marketlens.sources.tables import export_csv, read_csv, tidy_header

# Made-up names with everything that CSV files tend to lose.
NAMES = ["NA", " lead", "trail ", "a  b", 'say "hi"', "back\\slash", "\\\"", "one,two", "line\nbreak", "line\r\nbreak", "é ü 漢", "#no comment", "'", "null", None]
HEADERS = ["Symbol", "Name", "Last Sale", "Net Change", "% Change", "Market Cap", "Country", "IPO Year", "Volume", "Sector", "Industry"]


def listing_rows():
    return [(f"S{k}", name, "$12.50", -0.1, "-1.234%", 2e6 + k / 3, name, 1999, 2 ** 40, None, "x") for k, name in enumerate(NAMES)]


def test_headers_lose_spaces_and_percent_signs():
    assert [tidy_header(h) for h in HEADERS] == [f.name for f in schemas.LISTINGS.fields if f.name != "exchange"]


def test_text_comes_back_unchanged_whatever_the_order_of_columns(spark, tmp_path):
    columns = [f for f in schemas.LISTINGS.fields if f.name != "exchange"]
    rows = spark.createDataFrame(listing_rows(), type(schemas.LISTINGS)(columns)).toDF(*HEADERS)
    export_csv(rows, f"{tmp_path}/one")
    export_csv(rows.select(*[f"`{h}`" for h in reversed(HEADERS)]).withColumn("Other", rows["Name"]), f"{tmp_path}/two")
    found = feeds.read_listings(spark, {"NYSE": f"{tmp_path}/one", "NASDAQ": f"{tmp_path}/two"})
    assert found.schema.fieldNames() == schemas.LISTINGS.fieldNames()
    wanted = sorted(listing_rows(), key=lambda r: r[0])
    for exchange in ("NYSE", "NASDAQ"):
        assert [tuple(r)[:-1] for r in found.where(f"exchange = '{exchange}'").orderBy("symbol").collect()] == wanted


def test_columns_that_a_file_lacks_are_null_and_empty_text_too(spark, tmp_path):
    export_csv(spark.createDataFrame([("", "NA")], "`A b` string, c string"), str(tmp_path / "x"))
    schema = spark.createDataFrame([], "a_b string, c string, d int").schema
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "x"), schema).collect()] == [(None, "NA", None)]
