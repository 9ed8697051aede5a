"""Reference SQL (DuckDB dialect) for vector-line parsing, the starting k-means
assignment and the naive Bayes model, over the raw tables as views."""

from __future__ import annotations

from fjord.plans.reviews_sql import DECIMAL

TOKEN = rf"'\s*{DECIMAL}\s*'"
INTEGER = r"'\s*[+-]?[0-9]+\s*'"


def _is_number(t: str) -> str:
    return f"(regexp_full_match({t}, {TOKEN}) AND NOT isinf(TRY_CAST({t} AS DOUBLE)))"


def _reason(width: int, labelled: bool) -> str:
    expected = width + (1 if labelled else 0)
    label = (f" WHEN NOT regexp_full_match(tok[{expected}], {INTEGER}) "
             f"OR TRY_CAST(tok[{expected}] AS INTEGER) IS NULL THEN 'label'") if labelled else ""
    return (f"CASE WHEN regexp_full_match(line, '\\s*') THEN 'empty' "
            f"WHEN len(tok) <> {expected} THEN 'width' "
            f"WHEN NOT list_bool_and(list_transform(tok[1:{width}], lambda t: {_is_number('t')})) THEN 'number'"
            f"{label} END")


READ_POINTS_SQL = f"""
WITH t AS (SELECT point_id, line, string_split(line, ',') AS tok FROM points)
SELECT point_id, list_transform(tok, lambda x: TRY_CAST(x AS DOUBLE)) AS features
FROM t WHERE ({_reason(20, False)}) IS NULL"""

READ_LABELED_POINTS_SQL = f"""
WITH t AS (SELECT point_id, split, line, string_split(line, ',') AS tok FROM labeled_points)
SELECT point_id, split, list_transform(tok[1:20], lambda x: TRY_CAST(x AS DOUBLE)) AS features,
       TRY_CAST(tok[21] AS INTEGER) AS label
FROM t WHERE ({_reason(20, True)}) IS NULL"""

POINT_LINE_AUDIT_SQL = f"""
SELECT * FROM (
  SELECT 'points' AS source, point_id, {_reason(20, False)} AS reason
  FROM (SELECT point_id, line, string_split(line, ',') AS tok FROM points)
  UNION ALL
  SELECT 'labeled_points' AS source, point_id, {_reason(20, True)} AS reason
  FROM (SELECT point_id, line, string_split(line, ',') AS tok FROM labeled_points)
) WHERE reason IS NOT NULL"""

KMEANS_ASSIGN_SQL = f"""
WITH p AS ({READ_POINTS_SQL}),
c AS (SELECT (row_number() OVER (ORDER BY point_id) - 1)::INTEGER AS j, features AS cf
      FROM (SELECT * FROM p ORDER BY point_id LIMIT 20)),
d AS (
  SELECT p.point_id, c.j,
         list_reduce(list_transform(list_zip(p.features, c.cf), lambda z: (z[1] - z[2]) * (z[1] - z[2])),
                     lambda a, b: a + b) AS dist
  FROM p CROSS JOIN c)
SELECT point_id, j AS cluster, dist AS distance FROM d
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY dist, j) = 1"""

BAYES_FIT_SQL = f"""
WITH lp AS (SELECT * FROM ({READ_LABELED_POINTS_SQL}) WHERE split = 'train'),
u AS (SELECT label, unnest(features) AS x, unnest(range(20)) AS i FROM lp),
g AS (SELECT label, i, avg(x) AS m, var_pop(x) AS v FROM u GROUP BY label, i),
r AS (SELECT label, count(*)::BIGINT AS rows FROM lp GROUP BY label)
SELECT r.label, r.rows, r.rows / (SELECT count(*) FROM lp) AS prior,
       (SELECT list(m ORDER BY i) FROM g WHERE g.label = r.label) AS mean,
       (SELECT list(v ORDER BY i) FROM g WHERE g.label = r.label) AS variance
FROM r"""
