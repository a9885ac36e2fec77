"""Reference SQL (DuckDB dialect) stating what some queries return, used as tests.

NaN is recognised through its text form, which stays reliable for every NaN bit pattern.
Each statement reads the landed tables as views named after them (``price_bars``,
``listings``, ``rating_events``, ``holder_positions``, ``info_payloads``,
``index_members``) and restates the query's definition directly. Queries whose result needs
a fitted model, a distribution tail or a smoother have no entry.
"""

# The price history: every run replayed with the global high-water mark.
HISTORY = """
runs AS (
    SELECT refresh_date, max(date) AS run_last FROM price_bars GROUP BY refresh_date
), marks AS (
    SELECT refresh_date,
           max(run_last) OVER (ORDER BY refresh_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM runs
), history AS (
    SELECT b.date, b.open, b.high, b.low, b.close, b.volume, b.se, b.stock, b.refresh_date
    FROM price_bars b JOIN marks m USING (refresh_date)
    WHERE m.mark IS NULL OR b.date > m.mark
)"""

# The rating snapshot: each stock's latest pull.
SNAPSHOT = """
snapshot AS (
    SELECT date, firm, to_grade, from_grade, action, stock, refresh_date
    FROM (SELECT *, max(refresh_date) OVER (PARTITION BY stock) AS latest FROM rating_events)
    WHERE refresh_date = latest
)"""

# The cleaned universe and its one-row-per-symbol form.
UNIVERSE = """
universe AS (
    SELECT symbol, name, try_cast(replace(last_sale, '$', '') AS DOUBLE) AS last_sale,
           try_cast(replace(pct_change, '%', '') AS DOUBLE) AS change, market_cap, country, ipo_year,
           sector, industry, exchange AS se
    FROM listings WHERE market_cap >= 1000000 AND NOT (CAST(market_cap AS VARCHAR) ILIKE '%nan')
)"""

# Grade label scores, exact match; other labels score NULL.
GRADE_SCORE = """CASE
    WHEN to_grade IN ('Strong Buy', 'Top Pick') THEN 3
    WHEN to_grade IN ('Buy', 'Market Outperform', 'Long-Term Buy') THEN 2
    WHEN to_grade IN ('Outperform', 'Overweight', 'Positive', 'Accumulate') THEN 1
    WHEN to_grade IN ('Neutral', 'Hold', 'Hold Neutral', 'Market Perform', 'Sector Perform', 'Peer Perform',
                      'Perform', 'Equal-Weight', 'Equal-weight', 'Sector Weight', 'In-Line', 'Mixed', 'Average') THEN 0
    WHEN to_grade IN ('Underperform', 'Underweight') THEN -1
    WHEN to_grade IN ('Reduce', 'Negative') THEN -2
    WHEN to_grade = 'Sell' THEN -3
END"""

OUTCOMES = """
ratings AS (
    SELECT DISTINCT stock, date AS recom_date, firm, to_grade FROM snapshot
), bounded AS (
    SELECT *, CAST(timezone('UTC', recom_date) AS DATE) AS day,
           CAST(CAST(timezone('UTC', recom_date) AS DATE) + INTERVAL 1 MONTH AS DATE) AS recom_end_date
    FROM ratings
), windows AS (
    SELECT h.se, h.stock, r.recom_date, r.recom_end_date, r.firm, r.to_grade, h.date, h.open, h.close
    FROM bounded r JOIN history h ON h.stock = r.stock AND h.date BETWEEN r.day AND r.recom_end_date
), per_day AS (
    SELECT se, stock, recom_date, recom_end_date, firm, to_grade, date,
           max(CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END) AS c
    FROM windows WHERE open IS NOT NULL AND NOT (CAST(open AS VARCHAR) ILIKE '%nan')
    GROUP BY ALL
), edged AS (
    SELECT *, min(date) OVER w AS ps, max(date) OVER w AS pe FROM per_day
    WINDOW w AS (PARTITION BY se, stock, recom_date, recom_end_date, firm, to_grade)
), priced AS (
    SELECT se, stock, recom_date, recom_end_date, firm, to_grade, min(date) AS period_start,
           max(date) AS period_end, max(CASE WHEN date = ps THEN c END) AS start_price,
           max(CASE WHEN date = pe THEN c END) AS end_price
    FROM edged GROUP BY ALL
), outcomes AS (
    SELECT *, CASE WHEN start_price > 0 AND end_price IS NOT NULL
                   THEN (end_price - start_price) / start_price END AS growth_rate
    FROM priced
), o AS (
    SELECT *, CAST(CASE WHEN growth_rate > 0 THEN 1 ELSE 0 END AS INTEGER) AS pos_growth FROM outcomes
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


LOAD_HISTORY = _with(HISTORY) + "SELECT * FROM history"

LOAD_HISTORY_PER_STOCK = """
SELECT date, open, high, low, close, volume, se, stock, refresh_date
FROM (SELECT *, min(refresh_date) OVER (PARTITION BY stock, date) AS first_run FROM price_bars)
WHERE refresh_date = first_run
"""

TABLE_SUMMARY = _with(HISTORY) + """
SELECT count(*) AS rows, count(DISTINCT stock) AS stocks, min(date) AS first_date, max(date) AS last_date,
       max(refresh_date) AS last_refresh
FROM history"""

DAILY_COVERAGE = _with(HISTORY) + """
SELECT date, count(*) AS rows, count(DISTINCT stock) AS stocks FROM history GROUP BY date"""

SERIES_COVERAGE = _with(HISTORY) + """
SELECT stock, count(*) AS rows, count(DISTINCT date) AS dates, min(date) AS first_date, max(date) AS last_date,
       min(CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END) AS min_close,
       max(CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END) AS max_close,
       count(*) > count(DISTINCT date) AS repeated
FROM history GROUP BY stock"""

BUILD_UNIVERSE = _with(UNIVERSE) + "SELECT * FROM universe"

LISTING_COUNTS = _with(UNIVERSE) + """
SELECT se, count(*) AS rows, count(DISTINCT symbol) AS symbols FROM universe GROUP BY se"""

INGEST_UNIVERSE_PRICES = _with(UNIVERSE) + """
SELECT date, open, high, low, close, volume, se, stock, refresh_date
FROM price_bars b WHERE EXISTS (SELECT 1 FROM universe u WHERE u.symbol = b.stock AND u.se = b.se)"""

ADJUST_BARS = """
WITH f AS (
    SELECT * REPLACE (
        CASE WHEN CAST(open AS VARCHAR) NOT ILIKE '%nan' THEN open END AS open,
        CASE WHEN CAST(high AS VARCHAR) NOT ILIKE '%nan' THEN high END AS high,
        CASE WHEN CAST(low AS VARCHAR) NOT ILIKE '%nan' THEN low END AS low,
        CASE WHEN CAST(close AS VARCHAR) NOT ILIKE '%nan' THEN close END AS close,
        CASE WHEN CAST(adj_close AS VARCHAR) NOT ILIKE '%nan' THEN adj_close END AS adj_close)
    FROM price_bars
)
SELECT date,
       CASE WHEN adj_close IS NULL THEN open WHEN close <> 0 THEN open * (adj_close / close) END AS open,
       CASE WHEN adj_close IS NULL THEN high WHEN close <> 0 THEN high * (adj_close / close) END AS high,
       CASE WHEN adj_close IS NULL THEN low WHEN close <> 0 THEN low * (adj_close / close) END AS low,
       CASE WHEN adj_close IS NULL THEN close WHEN close <> 0 THEN adj_close END AS close,
       volume, se, stock, refresh_date
FROM f"""

SAMPLE_SYMBOLS = _with(UNIVERSE) + """
SELECT row_number() OVER (ORDER BY md5(symbol || '42'), symbol) AS position, symbol
FROM (SELECT DISTINCT symbol FROM universe)
ORDER BY md5(symbol || '42'), symbol LIMIT 25"""

NEGATIVE_ROWS_BY_STOCK = """
SELECT stock, count(*) AS negative_rows FROM price_bars
WHERE open < 0 OR high < 0 OR low < 0 OR close < 0 OR adj_close < 0 OR volume < 0
GROUP BY stock"""

NULL_ROWS_BY_STOCK = """
SELECT stock, count(*) FILTER (WHERE date IS NULL OR open IS NULL OR (CAST(open AS VARCHAR) ILIKE '%nan') OR high IS NULL OR (CAST(high AS VARCHAR) ILIKE '%nan')
                               OR low IS NULL OR (CAST(low AS VARCHAR) ILIKE '%nan') OR close IS NULL OR (CAST(close AS VARCHAR) ILIKE '%nan')
                               OR adj_close IS NULL OR (CAST(adj_close AS VARCHAR) ILIKE '%nan') OR volume IS NULL OR se IS NULL
                               OR refresh_date IS NULL) AS incomplete_rows,
       count(*) AS rows
FROM price_bars GROUP BY stock HAVING incomplete_rows > 0"""

COMPLETENESS_GATE = _with(HISTORY) + """
, win AS (
    SELECT * FROM history
    WHERE date BETWEEN (SELECT max(date) FROM history) - INTERVAL 60 DAY AND (SELECT max(date) FROM history)
)
SELECT max(date) AS last_date, count(*) FILTER (WHERE date = (SELECT max(date) FROM win)) AS rows_on_last_date,
       count(*) FILTER (WHERE date = (SELECT max(date) FROM win)) > 5000 AS passed
FROM win"""

LOAD_DUPLICATES = """
WITH latest AS (SELECT max(refresh_date) AS r FROM price_bars),
earlier AS (SELECT * FROM price_bars WHERE refresh_date < (SELECT r FROM latest)),
""" + HISTORY.replace("FROM price_bars", "FROM earlier") + """
SELECT stock, date, count(*) AS copies FROM (
    SELECT stock, date FROM history
    UNION ALL
    SELECT stock, date FROM price_bars WHERE refresh_date = (SELECT r FROM latest)
) GROUP BY stock, date HAVING count(*) > 1"""

INGEST_RATINGS = _with(SNAPSHOT) + "SELECT * FROM snapshot"

GRADE_COUNTS = _with(SNAPSHOT) + f"""
SELECT to_grade, CAST({GRADE_SCORE} AS INTEGER) AS score, count(*) AS ratings FROM snapshot GROUP BY to_grade"""

RATING_COVERAGE = _with(SNAPSHOT) + """
SELECT stock, count(*) AS ratings, count(DISTINCT firm) AS firms, min(date) AS first_date, max(date) AS last_date
FROM snapshot GROUP BY stock"""

MONTHLY_FIRM_COUNTS = _with(SNAPSHOT) + """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', date) AS DATE)) AS DATE) AS month, count(*) AS ratings,
       count(DISTINCT firm) AS firms, count(DISTINCT stock) AS stocks
FROM snapshot GROUP BY 1"""

CONSENSUS = f"""
scored AS (
    SELECT stock, firm, CAST(timezone('UTC', date) AS DATE) AS day, {GRADE_SCORE} AS score FROM snapshot
), consensus AS (
    SELECT stock, CAST(date_trunc('month', day) AS DATE) AS month, min(day) AS first_date, count(*) AS num_ratings,
           count(DISTINCT firm) AS num_firms, count(*) FILTER (WHERE score > 0) AS pos_ratings,
           count(*) FILTER (WHERE score < 0) AS neg_ratings, avg(score) AS grade_average,
           count(*) FILTER (WHERE score > 0) / count(*) AS pos_share,
           CASE WHEN avg(score) >= 1 THEN 'Buy' WHEN avg(score) <= -0.5 THEN 'Sell' ELSE 'Neutral' END AS grade_cat
    FROM scored GROUP BY stock, month
)"""

MONTHLY_CONSENSUS = _with(SNAPSHOT, CONSENSUS) + "SELECT * FROM consensus"

UNMATCHED_CONSENSUS_DATES = _with(HISTORY, SNAPSHOT, CONSENSUS) + """
SELECT * FROM consensus c
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.stock = c.stock AND h.date = c.first_date)"""

BUY_MONTH_RATINGS = _with(SNAPSHOT, CONSENSUS) + """
SELECT s.date, s.firm, s.to_grade, s.from_grade, s.action, s.stock,
       CAST(date_trunc('month', CAST(timezone('UTC', s.date) AS DATE)) AS DATE) AS month
FROM snapshot s
WHERE EXISTS (SELECT 1 FROM consensus c WHERE c.stock = s.stock AND c.grade_cat = 'Buy'
              AND c.month = CAST(date_trunc('month', CAST(timezone('UTC', s.date) AS DATE)) AS DATE))"""

OVERLAY_CONSENSUS = _with(HISTORY, SNAPSHOT, CONSENSUS) + """
SELECT h.date, h.stock, CASE WHEN (CAST(h.close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE h.close END AS close, c.grade_average,
       c.grade_cat, c.num_firms, coalesce(c.num_firms >= 3, false) AS marker
FROM history h LEFT JOIN consensus c ON c.stock = h.stock AND c.first_date = h.date
WHERE h.stock IN (SELECT stock FROM consensus)"""

RATING_WINDOWS = _with(HISTORY, SNAPSHOT, OUTCOMES) + "SELECT * FROM windows"

BACKTEST_RATINGS = _with(HISTORY, SNAPSHOT, OUTCOMES) + """
SELECT se, stock, recom_date, recom_end_date, firm, to_grade, period_start, period_end, start_price, end_price,
       growth_rate, pos_growth
FROM o"""

GRADE_ACCURACY = _with(HISTORY, SNAPSHOT, OUTCOMES) + """
SELECT row_number() OVER (ORDER BY count(*) DESC, to_grade) AS rank, to_grade, count(*) AS num_records,
       sum(pos_growth) AS pos_count, sum(pos_growth) / count(*) AS pos_rate
FROM o GROUP BY to_grade HAVING count(*) >= 100"""

FIRM_GRADE_ACCURACY = _with(HISTORY, SNAPSHOT, OUTCOMES) + """
SELECT row_number() OVER (ORDER BY count(*) DESC, to_grade) AS rank, to_grade, count(*) AS num_records,
       sum(pos_growth) AS pos_count, sum(pos_growth) / count(*) AS pos_rate
FROM o WHERE firm = 'Halvorsen Lane Securities' GROUP BY to_grade"""

FIRM_BUY_ACCURACY = _with(HISTORY, SNAPSHOT, OUTCOMES) + """
SELECT row_number() OVER (ORDER BY avg(pos_growth) DESC, firm) AS rank, firm, count(*) AS num_records,
       avg(pos_growth) AS pos_rate
FROM o WHERE to_grade = 'Buy' GROUP BY firm HAVING count(*) > 100"""

FIRM_SELL_ACCURACY = _with(HISTORY, SNAPSHOT, OUTCOMES) + """
SELECT row_number() OVER (ORDER BY neg_rate DESC, firm) AS rank, firm, num_records, neg_count, neg_rate FROM (
    SELECT firm, count(*) AS num_records, count(*) FILTER (WHERE growth_rate < 0) AS neg_count,
           count(*) FILTER (WHERE growth_rate < 0) / count(*) AS neg_rate
    FROM o WHERE to_grade = 'Sell' GROUP BY firm HAVING count(*) >= 30
) ORDER BY neg_rate DESC, firm LIMIT 20"""

EXCHANGE_ACCURACY = _with(HISTORY, SNAPSHOT, OUTCOMES) + """
SELECT * FROM (
    SELECT to_grade, se, count(*) AS num_records, sum(pos_growth) AS pos_growth_count,
           sum(pos_growth) / count(*) AS pos_growth_rate, avg(growth_rate) AS avg_growth_rate,
           sum(count(*)) OVER (PARTITION BY to_grade) AS total_num_records_grade
    FROM o GROUP BY to_grade, se
) WHERE total_num_records_grade >= 200"""

MOST_RATED_BUY = _with(HISTORY, SNAPSHOT, OUTCOMES) + """
SELECT row_number() OVER (ORDER BY buy_records DESC, stock) AS rank, * FROM (
    SELECT stock, count(*) FILTER (WHERE to_grade = 'Buy') AS buy_records, count(*) AS total_records,
           count(*) FILTER (WHERE to_grade = 'Buy') / count(*) AS buy_rate
    FROM o WHERE year(timezone('UTC', recom_date)) = 2021 GROUP BY stock
) ORDER BY buy_records DESC, stock LIMIT 25"""

MOST_RATED_SELL = _with(HISTORY, SNAPSHOT, OUTCOMES) + """
SELECT row_number() OVER (ORDER BY sell_records DESC, stock) AS rank, * FROM (
    SELECT stock, count(*) FILTER (WHERE to_grade IN ('Sell', 'Underweight', 'Underperform')) AS sell_records,
           count(*) AS total_records,
           count(*) FILTER (WHERE to_grade IN ('Sell', 'Underweight', 'Underperform')) / count(*) AS sell_rate
    FROM o WHERE year(timezone('UTC', recom_date)) = 2021 GROUP BY stock
) ORDER BY sell_records DESC, stock LIMIT 20"""

MONTHLY_BUY_ACCURACY = _with(HISTORY, SNAPSHOT, OUTCOMES) + """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', recom_date) AS DATE)) AS DATE) AS month,
       count(*) AS num_records, avg(CASE WHEN growth_rate > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM o WHERE to_grade = 'Buy' GROUP BY 1"""

MONTHLY_SELL_ACCURACY = _with(HISTORY, SNAPSHOT, OUTCOMES) + """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', recom_date) AS DATE)) AS DATE) AS month,
       count(*) AS num_records, avg(CASE WHEN growth_rate < 0 THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM o WHERE to_grade = 'Sell' GROUP BY 1"""

MOVING_AVERAGE = _with(HISTORY) + """
SELECT date, stock, se, c AS close,
       avg(c) OVER (PARTITION BY stock ORDER BY date, se, c NULLS FIRST
                    ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma
FROM (SELECT *, CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END AS c FROM history)"""

RETURNS = """
cleaned AS (SELECT *, CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END AS c FROM history),
filled AS (
    SELECT date, stock, se, c AS close,
           last_value(c IGNORE NULLS) OVER (PARTITION BY stock ORDER BY date, se, c NULLS FIRST
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM cleaned
), returns AS (
    SELECT date, stock, se, close,
           f / nullif(lag(f) OVER (PARTITION BY stock ORDER BY date, se, close NULLS FIRST), 0) - 1 AS pct_change
    FROM filled
)"""

DAILY_RETURNS = _with(HISTORY, RETURNS) + "SELECT * FROM returns"

RECENT_MOMENTUM = _with(HISTORY, RETURNS) + """
SELECT stock, avg(CASE WHEN rn <= 30 THEN pct_change END) AS momentum
FROM (SELECT *, row_number() OVER (PARTITION BY stock ORDER BY date DESC, se DESC, close DESC NULLS LAST,
                                                    pct_change DESC NULLS LAST) AS rn
      FROM returns)
GROUP BY stock"""

LAST_BARS = _with(HISTORY) + """
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stock ORDER BY date DESC, se ASC, refresh_date DESC) AS rn FROM history
) WHERE rn <= 10"""

FIRST_LAST_BARS = _with(HISTORY) + """
, edged AS (SELECT *, min(date) OVER (PARTITION BY stock) AS lo, max(date) OVER (PARTITION BY stock) AS hi FROM history)
SELECT date, open, high, low, close, volume, se, stock, refresh_date, 'first' AS edge FROM edged WHERE date = lo
UNION ALL
SELECT date, open, high, low, close, volume, se, stock, refresh_date, 'last' AS edge FROM edged WHERE date = hi"""

GROWTH = """
valid AS (SELECT stock, date, close FROM scoped WHERE close IS NOT NULL AND NOT (CAST(close AS VARCHAR) ILIKE '%nan')),
edged AS (SELECT *, min(date) OVER (PARTITION BY stock) AS lo, max(date) OVER (PARTITION BY stock) AS hi FROM valid),
g AS (
    SELECT stock, min(lo) AS start_date, max(CASE WHEN date = lo THEN close END) AS start_price,
           max(hi) AS end_date, max(CASE WHEN date = hi THEN close END) AS end_price
    FROM edged GROUP BY stock
), gr AS (
    SELECT *, CASE WHEN start_price <> 0 THEN (end_price - start_price) / start_price END AS growth_rate FROM g
)
SELECT stock, start_date, start_price, end_date, end_price, growth_rate,
       CAST(CASE WHEN growth_rate > 0 THEN 1 ELSE 0 END AS INTEGER) AS pos_growth,
       row_number() OVER (ORDER BY growth_rate DESC NULLS LAST, stock) AS rank
FROM gr"""

PERIOD_GROWTH = _with(HISTORY, "scoped AS (SELECT * FROM history)", GROWTH)

INDEX_MEMBER_GROWTH = _with(HISTORY, """
scoped AS (SELECT * FROM history WHERE date >= DATE '2021-01-01'
           AND stock IN (SELECT symbol FROM index_members))""", GROWTH)

PRICE_SERIES = _with(HISTORY) + """
SELECT date, stock, CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END AS close,
       round_even(CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END, 0) AS close_rounded
FROM history
WHERE date BETWEEN (SELECT max(date) FROM history) - INTERVAL 360 DAY AND (SELECT max(date) FROM history)"""

BENCHMARK_CORRELATION = _with(HISTORY) + """
, daily AS (
    SELECT stock, date, max(CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END) AS close, count(*) AS n
    FROM history GROUP BY stock, date
), bench AS (SELECT date, close AS b FROM daily WHERE stock = 'RCZH'),
pairs AS (SELECT d.*, bench.b FROM daily d LEFT JOIN bench USING (date)),
sums AS (
    SELECT stock, regr_count(close, b) AS k, regr_sxx(close, b) AS sbb, regr_syy(close, b) AS sss,
           regr_sxy(close, b) AS sbs, max(CASE WHEN date = (SELECT max(date) FROM history) THEN close END) AS last_close,
           sum(n) AS rows
    FROM pairs GROUP BY stock
)
SELECT stock, CASE WHEN k >= 2 AND sbb > 0 AND sss > 0 THEN greatest(-1.0, least(1.0, sbs / sqrt(sbb * sss))) END
           AS correlation,
       last_close, (SELECT max(date) FROM history) AS last_date, rows
FROM sums"""

DESCRIBE_SERIES_LENGTH = _with(HISTORY) + """
, lengths AS (SELECT stock, CAST(count(*) AS DOUBLE) AS v FROM history GROUP BY stock)
SELECT count(*) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM lengths"""

INGEST_ATTRIBUTES = """
WITH latest AS (
    SELECT stock, payload, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY stock ORDER BY fetched_at DESC) AS rn FROM info_payloads)
    WHERE rn = 1
), objects AS (
    SELECT * FROM latest
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND list_has_all(json_keys(payload), ['exchange', 'shortName', 'longName', 'currentPrice', 'targetLowPrice',
                                            'targetMeanPrice', 'targetMedianPrice', 'targetHighPrice',
                                            'recommendationKey'])
)
SELECT stock, payload ->> 'exchange' AS exchange, payload ->> 'shortName' AS short_name,
       payload ->> 'longName' AS long_name, CAST(payload ->> 'currentPrice' AS DOUBLE) AS current_price,
       CAST(payload ->> 'targetLowPrice' AS DOUBLE) AS target_low_price,
       CAST(payload ->> 'targetMeanPrice' AS DOUBLE) AS target_mean_price,
       CAST(payload ->> 'targetMedianPrice' AS DOUBLE) AS target_median_price,
       CAST(payload ->> 'targetHighPrice' AS DOUBLE) AS target_high_price,
       payload ->> 'recommendationKey' AS recommendation, fetched_at AS date_utc
FROM objects"""

INGEST_HOLDERS = """
SELECT holder, shares, date_reported, perc_out, value, stock, refresh_date
FROM (SELECT *, max(refresh_date) OVER (PARTITION BY stock) AS latest FROM holder_positions)
WHERE refresh_date = latest"""

APPEND_NEW_BARS = """
WITH latest AS (SELECT max(refresh_date) AS r FROM price_bars),
earlier AS (SELECT * FROM price_bars WHERE refresh_date < (SELECT r FROM latest)),
""" + HISTORY.replace("FROM price_bars", "FROM earlier") + """
SELECT date, open, high, low, close, volume, se, stock, refresh_date FROM price_bars
WHERE refresh_date = (SELECT r FROM latest)
  AND (date > (SELECT max(date) FROM history) OR (SELECT max(date) FROM history) IS NULL)"""

LOAD_STATUS = """
WITH earlier AS (SELECT * FROM price_bars WHERE refresh_date < TIMESTAMPTZ '2022-07-01 01:30:00+00'),
""" + HISTORY.replace("FROM price_bars", "FROM earlier") + """
, s AS (
    SELECT TIMESTAMPTZ '2022-07-01 01:30:00+00' AS run_ts, (SELECT max(date) FROM history) AS last_bar_date,
           CAST(timezone('America/New_York', TIMESTAMPTZ '2022-07-01 01:30:00+00') AS DATE) AS ny_date
)
SELECT run_ts, last_bar_date, ny_date,
       CASE WHEN last_bar_date >= ny_date THEN 'up_to_date'
            WHEN last_bar_date IS NULL OR isodow(ny_date) <= 5 THEN 'load' ELSE 'skip' END AS status
FROM s"""

# Query name -> reference SQL.
ORACLE_SQL = {
    "load_history": LOAD_HISTORY,
    "load_history_per_stock": LOAD_HISTORY_PER_STOCK,
    "table_summary": TABLE_SUMMARY,
    "daily_coverage": DAILY_COVERAGE,
    "series_coverage": SERIES_COVERAGE,
    "build_universe": BUILD_UNIVERSE,
    "listing_counts": LISTING_COUNTS,
    "ingest_universe_prices": INGEST_UNIVERSE_PRICES,
    "adjust_bars": ADJUST_BARS,
    "sample_symbols": SAMPLE_SYMBOLS,
    "negative_rows_by_stock": NEGATIVE_ROWS_BY_STOCK,
    "null_rows_by_stock": NULL_ROWS_BY_STOCK,
    "completeness_gate": COMPLETENESS_GATE,
    "load_duplicates": LOAD_DUPLICATES,
    "ingest_ratings": INGEST_RATINGS,
    "grade_counts": GRADE_COUNTS,
    "rating_coverage": RATING_COVERAGE,
    "monthly_firm_counts": MONTHLY_FIRM_COUNTS,
    "monthly_consensus": MONTHLY_CONSENSUS,
    "unmatched_consensus_dates": UNMATCHED_CONSENSUS_DATES,
    "buy_month_ratings": BUY_MONTH_RATINGS,
    "overlay_consensus": OVERLAY_CONSENSUS,
    "rating_windows": RATING_WINDOWS,
    "backtest_ratings": BACKTEST_RATINGS,
    "grade_accuracy": GRADE_ACCURACY,
    "firm_grade_accuracy": FIRM_GRADE_ACCURACY,
    "firm_buy_accuracy": FIRM_BUY_ACCURACY,
    "firm_sell_accuracy": FIRM_SELL_ACCURACY,
    "exchange_accuracy": EXCHANGE_ACCURACY,
    "most_rated_buy": MOST_RATED_BUY,
    "most_rated_sell": MOST_RATED_SELL,
    "monthly_buy_accuracy": MONTHLY_BUY_ACCURACY,
    "monthly_sell_accuracy": MONTHLY_SELL_ACCURACY,
    "moving_average": MOVING_AVERAGE,
    "daily_returns": DAILY_RETURNS,
    "recent_momentum": RECENT_MOMENTUM,
    "last_bars": LAST_BARS,
    "first_last_bars": FIRST_LAST_BARS,
    "period_growth": PERIOD_GROWTH,
    "index_member_growth": INDEX_MEMBER_GROWTH,
    "price_series": PRICE_SERIES,
    "describe_series_length": DESCRIBE_SERIES_LENGTH,
    "ingest_attributes": INGEST_ATTRIBUTES,
    "ingest_holders": INGEST_HOLDERS,
    "append_new_bars": APPEND_NEW_BARS,
    "load_status": LOAD_STATUS,
}
