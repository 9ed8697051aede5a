"""Reference SQL (DuckDB dialect) for the review jobs, over the raw tables registered
as views under their own names. Tests compare each job with its statement.

The parsing rules are written once as SQL expression templates and expanded into
each statement.
"""

from __future__ import annotations

DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Full English month names, January to December.
MONTHS = "['january','february','march','april','may','june','july','august','september','october','november','december']"


def trimmed(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def number(x: str) -> str:
    t = trimmed(x)
    return (f"(CASE WHEN regexp_full_match({t}, '{DECIMAL}') AND NOT isinf(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def date(x: str) -> str:
    s = rf"regexp_replace({trimmed(x)}, '\s*([-/,])\s*', '\1', 'g')"
    def ymd(y, m, d):
        return (f"TRY_CAST(try_strptime(printf('%04d-%02d-%02d', TRY_CAST({y} AS INTEGER), "
                f"TRY_CAST({m} AS INTEGER), TRY_CAST({d} AS INTEGER)), '%Y-%m-%d') AS DATE)")
    iso = r"'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$'"
    slash = r"'^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$'"
    named = r"'^([A-Za-z]+) +([0-9]{1,2}),([0-9]{4})$'"
    month = f"list_position({MONTHS}, lower(regexp_extract({s}, {named}, 1)))"
    return (
        f"(CASE WHEN regexp_matches({s}, {iso}) THEN "
        f"{ymd(f'regexp_extract({s}, {iso}, 1)', f'regexp_extract({s}, {iso}, 2)', f'regexp_extract({s}, {iso}, 3)')} "
        f"WHEN regexp_matches({s}, {slash}) THEN "
        f"{ymd(f'regexp_extract({s}, {slash}, 1)', f'regexp_extract({s}, {slash}, 2)', f'regexp_extract({s}, {slash}, 3)')} "
        f"WHEN regexp_matches({s}, {named}) AND coalesce({month}, 0) > 0 THEN "
        f"{ymd(f'regexp_extract({s}, {named}, 3)', month, f'regexp_extract({s}, {named}, 2)')} END)"
    )


def celsius(x: str) -> str:
    t = trimmed(x)
    pattern = "'^(.*?)(℃|°C|℉|°F)$'"
    num = f"regexp_extract({t}, {pattern}, 1)"
    unit = f"regexp_extract({t}, {pattern}, 2)"
    value = (f"(CASE WHEN regexp_full_match({num}, '{DECIMAL}') AND NOT isinf(TRY_CAST({num} AS DOUBLE)) "
             f"THEN TRY_CAST({num} AS DOUBLE) END)")
    return (f"(CASE WHEN {unit} IN ('℃', '°C') THEN {value} "
            f"WHEN {unit} IN ('℉', '°F') THEN round(({value} - 32) / 1.8, 1) END)")


def income(x: str) -> str:
    n = number(x)
    return f"(CASE WHEN {n} <> -1 THEN {n} END)"


SAMPLED = "(('0x' || substr(md5('42:' || review_id), 1, 8))::UBIGINT / 4294967296.0 < 0.2)"

PARSED_COLUMNS = f"""
  record_id, received_at, review_id,
  {number('longitude')} AS longitude, {number('latitude')} AS latitude,
  {number('altitude')} AS altitude, {date('review_date')} AS review_date,
  {celsius('temperature')} AS temperature, {number('rating')} AS rating, user_id,
  {date('user_birthday')} AS user_birthday, lower(user_nationality) AS user_nationality,
  lower(user_career) AS user_career, {income('user_income')} AS user_income"""

READ_REVIEWS_SQL = f"SELECT {PARSED_COLUMNS} FROM review_records"

IN_BOX = "longitude BETWEEN 8.1461259 AND 11.1993265 AND latitude BETWEEN 56.5824856 AND 57.750511"

KEPT_CTE = f"kept AS (SELECT {PARSED_COLUMNS} FROM review_records WHERE {SAMPLED}), " \
           f"boxed AS (SELECT * FROM kept WHERE {IN_BOX})"

STRATIFIED_SAMPLE_SQL = f"SELECT * FROM review_records WHERE {SAMPLED}"

CAREER_SAMPLE_COUNTS_SQL = f"""
SELECT lower(user_career) AS career, count(*)::BIGINT AS records,
       count_if(coalesce({SAMPLED}, false))::BIGINT AS sampled
FROM review_records GROUP BY 1"""

VALID_RANGE_STATS_SQL = f"""
WITH {KEPT_CTE}
SELECT max(rating) FILTER (WHERE rating BETWEEN 0 AND 100) AS max_rating,
       min(rating) FILTER (WHERE rating BETWEEN 0 AND 100) AS min_rating,
       avg(rating) FILTER (WHERE rating BETWEEN 0 AND 100) AS mean_rating,
       count(rating) FILTER (WHERE rating BETWEEN 0 AND 100)::BIGINT AS valid_ratings
FROM boxed"""

GROUP_MEAN_INCOME_SQL = f"""
WITH {KEPT_CTE}
SELECT user_career AS career, user_nationality AS nationality, avg(user_income) AS mean_income,
       count(user_income)::BIGINT AS known_incomes, count(*)::BIGINT AS rows
FROM boxed GROUP BY 1, 2"""

CAREER_RATING_STATS_SQL = f"""
WITH {KEPT_CTE}
SELECT user_career AS career,
       max(rating) FILTER (WHERE rating BETWEEN 0 AND 100) AS max_rating,
       min(rating) FILTER (WHERE rating BETWEEN 0 AND 100) AS min_rating,
       avg(rating) FILTER (WHERE rating BETWEEN 0 AND 100) AS mean_rating,
       count(rating) FILTER (WHERE rating BETWEEN 0 AND 100)::BIGINT AS valid_ratings
FROM boxed GROUP BY 1"""


def _clean_sql(sample: bool, per_career: bool) -> str:
    where = f"WHERE {SAMPLED}" if sample else ""
    stats_key = "user_career" if per_career else "1"
    join_stats = ("LEFT JOIN stats s ON b.user_career IS NOT DISTINCT FROM s.k" if per_career
                  else "CROSS JOIN stats s")
    return f"""
WITH kept AS (SELECT {PARSED_COLUMNS} FROM review_records {where}),
boxed AS (SELECT * FROM kept WHERE {IN_BOX}),
stats AS (
  SELECT {stats_key} AS k,
         max(rating) FILTER (WHERE rating BETWEEN 0 AND 100) AS mx,
         min(rating) FILTER (WHERE rating BETWEEN 0 AND 100) AS mn,
         avg(rating) FILTER (WHERE rating BETWEEN 0 AND 100) AS mean
  FROM boxed GROUP BY 1),
means AS (SELECT user_career AS c, user_nationality AS n, avg(user_income) AS mi FROM boxed GROUP BY 1, 2)
SELECT b.record_id, b.review_id, b.longitude, b.latitude, b.altitude, b.review_date, b.temperature,
       CASE WHEN s.mx = s.mn THEN NULL
            ELSE ((CASE WHEN b.rating BETWEEN 0 AND 100 THEN b.rating ELSE s.mean END) - s.mn) / (s.mx - s.mn)
       END AS rating,
       b.user_id, b.user_birthday, b.user_nationality, b.user_career,
       coalesce(b.user_income, m.mi) AS user_income
FROM boxed b
LEFT JOIN means m ON b.user_career IS NOT DISTINCT FROM m.c AND b.user_nationality IS NOT DISTINCT FROM m.n
{join_stats}"""


CLEAN_REVIEWS_SQL = _clean_sql(sample=True, per_career=False)
CLEAN_ALL_REVIEWS_SQL = _clean_sql(sample=False, per_career=False)
CLEAN_REVIEWS_PER_CAREER_SQL = _clean_sql(sample=True, per_career=True)

DEDUPE_REVIEW_RECORDS_SQL = """
SELECT review_id, record_id, received_at, longitude, latitude, altitude, review_date, temperature,
       rating, user_id, user_birthday, user_nationality, user_career, user_income
FROM review_records WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, record_id DESC) = 1"""

QUARANTINE_REVIEW_RECORDS_SQL = f"""
SELECT record_id, review_id, reason FROM (
  SELECT record_id, review_id,
         CASE WHEN review_id IS NULL OR longitude IS NULL OR latitude IS NULL OR altitude IS NULL
                   OR review_date IS NULL OR temperature IS NULL OR rating IS NULL OR user_id IS NULL
                   OR user_birthday IS NULL OR user_nationality IS NULL OR user_career IS NULL
                   OR user_income IS NULL THEN 'short'
              WHEN {number('longitude')} IS NULL OR {number('latitude')} IS NULL THEN 'coordinates'
         END AS reason
  FROM review_records) WHERE reason IS NOT NULL"""

_AUDITED = [("longitude", number), ("latitude", number), ("altitude", number), ("review_date", date),
            ("temperature", celsius), ("rating", number), ("user_birthday", date), ("user_income", income)]

REVIEW_FIELD_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS field, count({name})::BIGINT AS present, "
    f"count_if({name} IS NOT NULL AND {parse(name)} IS NULL)::BIGINT AS unparsed FROM review_records"
    for name, parse in _AUDITED)

_OTHER_FIELDS = """longitude, latitude, altitude, review_date, temperature, rating, user_id, user_birthday,
  user_nationality, user_career, user_income"""

REVIEW_HISTORY_SQL = f"""
WITH steps AS (
  SELECT *, row({_OTHER_FIELDS}) IS NOT DISTINCT FROM lag(row({_OTHER_FIELDS})) OVER w AS same, row_number() OVER w AS nr
  FROM review_records WINDOW w AS (PARTITION BY review_id ORDER BY received_at, record_id)),
numbered AS (
  SELECT *, count_if(nr = 1 OR NOT same) OVER (PARTITION BY review_id ORDER BY received_at, record_id)::INTEGER AS version
  FROM steps),
versions AS (
  SELECT review_id, version, arg_min(record_id, nr) AS record_id, min(received_at) AS valid_from,
         count(*)::BIGINT AS deliveries, {_OTHER_FIELDS}
  FROM numbered GROUP BY ALL)
SELECT review_id, version, record_id, valid_from,
       lead(valid_from) OVER (PARTITION BY review_id ORDER BY version) AS valid_to, deliveries, {_OTHER_FIELDS}
FROM versions"""

REVIEW_MONTHLY_STATS_SQL = f"""
SELECT date_trunc('month', review_date)::DATE AS month, count(valid)::BIGINT AS valid_ratings, avg(valid) AS mean_rating,
       min(valid) AS min_rating, max(valid) AS max_rating
FROM (SELECT review_date, CASE WHEN rating BETWEEN 0 AND 100 THEN rating END AS valid
      FROM ({READ_REVIEWS_SQL}) WHERE {IN_BOX})
GROUP BY 1"""

REVIEWER_PROFILES_SQL = f"""
WITH latest AS (
  SELECT * FROM ({READ_REVIEWS_SQL}) WHERE record_id IN (SELECT record_id FROM ({DEDUPE_REVIEW_RECORDS_SQL})))
SELECT user_id, count(*)::BIGINT AS reviews, min(review_date) AS first_review, max(review_date) AS last_review,
       first(user_birthday ORDER BY received_at DESC, record_id DESC) FILTER (WHERE user_birthday IS NOT NULL) AS user_birthday,
       first(user_nationality ORDER BY received_at DESC, record_id DESC) FILTER (WHERE user_nationality IS NOT NULL) AS user_nationality,
       first(user_career ORDER BY received_at DESC, record_id DESC) FILTER (WHERE user_career IS NOT NULL) AS user_career,
       first(user_income ORDER BY received_at DESC, record_id DESC) FILTER (WHERE user_income IS NOT NULL) AS user_income,
       count(*) FILTER (WHERE rating BETWEEN 0 AND 100)::BIGINT AS valid_ratings,
       avg(rating) FILTER (WHERE rating BETWEEN 0 AND 100) AS mean_rating
FROM latest WHERE user_id IS NOT NULL GROUP BY user_id"""

ESTIMATE_MISSING_RATINGS_SQL = f"""
WITH kept AS (
  SELECT record_id, review_id, radians(longitude) AS lon, radians(latitude) AS lat, rating, coalesce(rating BETWEEN 0 AND 100, false) AS valid
  FROM ({READ_REVIEWS_SQL}) WHERE {IN_BOX} AND record_id IN (SELECT record_id FROM ({DEDUPE_REVIEW_RECORDS_SQL}))),
pairs AS (
  SELECT q.record_id, n.record_id AS other, n.rating,
         2 * 6371 * asin(sqrt(least(1, pow(sin((n.lat - q.lat) / 2), 2) + cos(q.lat) * cos(n.lat) * pow(sin((n.lon - q.lon) / 2), 2)))) AS km
  FROM kept q, kept n WHERE NOT q.valid AND n.valid),
nearest AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY km, other) <= 10)
SELECT q.record_id, any_value(q.review_id) AS review_id, count(n.km)::INTEGER AS neighbours, avg(n.rating) AS estimate, max(n.km) AS farthest_km
FROM kept q LEFT JOIN nearest n USING (record_id) WHERE NOT q.valid GROUP BY q.record_id"""
