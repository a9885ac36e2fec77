import pytest
from market_rows import bars, d, ts

from marketlens.operators import ratings as rt

RUN = ts(2022, 6, 1)
RATING_DDL = ("date timestamp, firm string, to_grade string, from_grade string, action string, "
              "stock string, refresh_date timestamp")


def ratings(spark, rows):
    return spark.createDataFrame([(t, f, g, "", "main", s, RUN) for t, f, g, s in rows], RATING_DDL)


def test_monthly_consensus_example(spark):
    snap = ratings(spark, [(ts(2022, 1, 5, 13), "F1", "Buy", "A"), (ts(2022, 1, 3), "F2", "Hold", "A"),
                           (ts(2022, 1, 9), "F2", "Unrated", "A"), (ts(2022, 2, 1), "F1", "Sell", "A")])
    out = {str(r.month): r for r in rt.monthly_consensus(snap).collect()}
    jan = out["2022-01-01"]
    assert (jan.num_ratings, jan.num_firms, jan.pos_ratings, jan.neg_ratings) == (3, 2, 1, 0)
    assert jan.grade_average == pytest.approx(1.0) and jan.pos_share == pytest.approx(1 / 3)
    assert jan.grade_cat == "Buy" and str(jan.first_date) == "2022-01-03"
    assert out["2022-02-01"].grade_cat == "Sell"


def test_rating_windows_clamp_and_outcomes(spark):
    # A January 31 rating runs to February 28; bars on both ends are included.
    hist = bars(spark, [("2022-01-31", 10.0, "A", RUN), ("2022-02-15", 11.0, "A", RUN),
                        ("2022-02-28", 12.0, "A", RUN), ("2022-03-01", 99.0, "A", RUN),
                        ("2022-01-31", 5.0, "Z", RUN)])
    snap = ratings(spark, [(ts(2022, 1, 31, 23, 59), "F", "Buy", "A"), (ts(2022, 1, 31, 23, 59), "F", "Buy", "A"),
                           (ts(2022, 3, 5), "F", "Sell", "A")])
    win = rt.rating_windows(snap, hist).collect()
    assert sorted(str(r.date) for r in win) == ["2022-01-31", "2022-02-15", "2022-02-28"]
    assert {str(r.recom_end_date) for r in win} == {"2022-02-28"}
    out = rt.rating_outcomes(rt.rating_windows(snap, hist)).collect()
    assert len(out) == 1
    o = out[0]
    assert (o.start_price, o.end_price, o.pos_growth) == (10.0, 12.0, 1)
    assert o.growth_rate == pytest.approx(0.2)


def test_outcome_rules_for_bad_prices(spark):
    rows = [(d("2022-01-03"), float("nan"), 1.0, 1.0, 1.0, None, 1, "NASDAQ", "A", RUN),
            (d("2022-01-04"), 1.0, 1.0, 1.0, float("nan"), None, 1, "NASDAQ", "A", RUN),
            (d("2022-01-05"), 1.0, 1.0, 1.0, 4.0, None, 1, "NASDAQ", "A", RUN),
            (d("2022-01-03"), 1.0, 1.0, 1.0, 0.0, None, 1, "NASDAQ", "B", RUN),
            (d("2022-01-04"), 1.0, 1.0, 1.0, 3.0, None, 1, "NASDAQ", "B", RUN),
            (d("2022-01-03"), 1.0, 1.0, 1.0, 2.0, None, 1, "NASDAQ", "C", RUN),
            (d("2022-01-04"), 1.0, 1.0, 1.0, 2.0, None, 1, "NASDAQ", "C", RUN)]
    from market_rows import BAR_DDL
    hist = spark.createDataFrame(rows, BAR_DDL)
    snap = ratings(spark, [(ts(2022, 1, 3), "F", "Buy", s) for s in "ABC"])
    out = {r.stock: r for r in rt.rating_outcomes(rt.rating_windows(snap, hist)).collect()}
    # NaN open on 01-03 drops that bar; the first remaining close is NaN, so no start price
    assert str(out["A"].period_start) == "2022-01-04" and out["A"].start_price is None
    assert out["A"].growth_rate is None and out["A"].pos_growth == 0
    assert out["B"].growth_rate is None and out["B"].pos_growth == 0  # start price 0
    assert out["C"].growth_rate == 0.0 and out["C"].pos_growth == 0


def test_snap_to_next_trading_day(spark):
    hist = bars(spark, [("2022-01-07", 1.0, "A", RUN), ("2022-01-10", 1.0, "A", RUN)])
    snap = ratings(spark, [(ts(2022, 1, 8, 12), "F", "Buy", "A"), (ts(2022, 1, 7), "F", "Buy", "A"),
                           (ts(2022, 1, 11), "F", "Buy", "A"), (ts(2022, 1, 8), "F", "Buy", "Q")])
    out = sorted((str(r.rating_day), r.stock, str(r.trade_date)) for r in rt.snap_to_trading_day(snap, hist).collect())
    assert out == [("2022-01-07", "A", "2022-01-07"), ("2022-01-08", "A", "2022-01-10"),
                   ("2022-01-08", "Q", "None"), ("2022-01-11", "A", "None")]


def test_reports(spark):
    o = spark.createDataFrame(
        [("NYSE", s, ts(2021, m, 1), d("2021-12-31"), firm, g, None, None, None, None, gr, 1 if gr and gr > 0 else 0)
         for s, m, firm, g, gr in [("A", 1, "F", "Buy", 0.1), ("B", 1, "F", "Buy", -0.1), ("A", 2, "G", "Sell", -0.2),
                                   ("B", 2, "G", "Sell", None), ("C", 3, "F ", "Buy", 0.3)]],
        "se string, stock string, recom_date timestamp, recom_end_date date, firm string, to_grade string, "
        "period_start date, period_end date, start_price double, end_price double, growth_rate double, pos_growth int")
    acc = rt.grade_accuracy(o, min_n=None).collect()
    assert [(r.rank, r.to_grade, r.num_records, r.pos_count) for r in acc] == [(1, "Buy", 3, 2), (2, "Sell", 2, 0)]
    firm = rt.grade_accuracy(o, min_n=None, firm="F").collect()
    assert [(r.to_grade, r.num_records) for r in firm] == [("Buy", 2)]
    sell = rt.firm_sell_accuracy(o, min_n=1).first()
    assert (sell.firm, sell.neg_count, sell.neg_rate) == ("G", 1, 0.5)
    monthly = {str(r.month): r.hit_rate for r in rt.monthly_accuracy(o, "Sell", rise=False).collect()}
    assert monthly == {"2021-02-01": 0.5}
    top = rt.most_rated(o, 2021, ["Buy"], 2, "buy").collect()
    assert [(r.rank, r.stock, r.buy_records, r.total_records) for r in top] == [(1, "A", 1, 2), (2, "B", 1, 2)]
    ex = rt.exchange_accuracy(o, min_total=3).collect()
    assert [(r.to_grade, r.total_num_records_grade) for r in ex] == [("Buy", 3)]
