"""Reference SQL (DuckDB dialect) for the ego-network jobs, over the raw tables as
views."""

from __future__ import annotations

_TRIM = r"regexp_replace(flags, '^\s+|\s+$', '', 'g')"
TOKENS = rf"(CASE WHEN {_TRIM} = '' THEN []::VARCHAR[] ELSE regexp_split_to_array({_TRIM}, '\s+') END)"

NODES = f"(SELECT DISTINCT node_id, ego_id, {TOKENS} AS tok FROM ego_node_flags)"
VERTICES = "(SELECT DISTINCT node_id AS id, ego_id FROM ego_node_flags)"

_CIRCLE_TRIM = r"regexp_replace(line, '^\s+|\s+$', '', 'g')"
CIRCLES = rf"""(
  SELECT ego_id, circle_pos, tok[1] AS circle,
         list_transform(list_filter(tok[2:], lambda t: regexp_full_match(t, '[+-]?[0-9]+')),
                        lambda t: TRY_CAST(t AS BIGINT)) AS members
  FROM (SELECT DISTINCT ego_id, circle_pos, regexp_split_to_array({_CIRCLE_TRIM}, '[ \t]+') AS tok
        FROM ego_circles)
  WHERE len(list_filter(tok[2:], lambda t: regexp_full_match(t, '[+-]?[0-9]+'))) > 0)"""

READ_FEATURE_DICTIONARY_SQL = """
SELECT name, min(pos)::INTEGER AS first_pos, count(*)::INTEGER AS width,
       list(value_id ORDER BY pos) AS value_ids
FROM feature_names GROUP BY name"""

READ_NODE_FLAGS_SQL = f"""
SELECT node_id, ego_id, len(tok)::INTEGER AS width,
       list_transform(tok, lambda t: CASE WHEN t = '0' THEN 0 ELSE 1 END) AS bits
FROM {NODES}"""

READ_CIRCLES_SQL = f"SELECT ego_id, circle_pos, circle, members FROM {CIRCLES}"

AUDIT_FEATURE_WIDTH_SQL = f"""
SELECT node_id, ego_id, len(tok)::INTEGER AS width FROM {NODES}
WHERE len(tok) <> (SELECT count(*) FROM feature_names)"""

AUDIT_EDGE_SYMMETRY_SQL = """
SELECT * FROM (
  SELECT ego_id, least(from_id, to_id) AS node_a, greatest(from_id, to_id) AS node_b,
         count_if(from_id <= to_id)::BIGINT AS forward, count_if(from_id >= to_id)::BIGINT AS backward
  FROM ego_edges GROUP BY ALL)
WHERE forward <> 1 OR backward <> 1 OR node_a = node_b"""

ALL_EDGES = """(
  SELECT ego_id, from_id, to_id FROM ego_edges
  UNION ALL
  SELECT ego_id, ego_id AS from_id, node_id AS to_id
  FROM (SELECT DISTINCT ego_id, node_id FROM ego_node_flags) WHERE node_id <> ego_id
  UNION ALL
  SELECT ego_id, node_id AS from_id, ego_id AS to_id
  FROM (SELECT DISTINCT ego_id, node_id FROM ego_node_flags) WHERE node_id <> ego_id)"""

ADD_EGO_EDGES_SQL = f"SELECT * FROM {ALL_EDGES}"

FRIENDSHIPS = f"""(
  SELECT DISTINCT from_id AS src, to_id AS dst, 'Be_Friend_With' AS relationship FROM {ALL_EDGES}
  WHERE from_id IN (SELECT node_id FROM ego_node_flags) AND to_id IN (SELECT node_id FROM ego_node_flags))"""

BUILD_FRIENDSHIPS_SQL = f"SELECT * FROM {FRIENDSHIPS}"

MEMBERSHIPS = f"""(
  SELECT ego_id, circle_pos, circle, member FROM (
    SELECT ego_id, circle_pos, circle, unnest(members) AS member FROM {CIRCLES})
  WHERE member IN (SELECT node_id FROM ego_node_flags))"""

EXPLODE_MEMBERSHIPS_SQL = f"SELECT * FROM {MEMBERSHIPS}"

COLLECT_CIRCLES_SQL = f"""
SELECT v.id, coalesce(l.circle, []::VARCHAR[]) AS circle
FROM {VERTICES} v LEFT JOIN (
  SELECT member AS id, list(circle ORDER BY ego_id, circle_pos) AS circle FROM {MEMBERSHIPS} GROUP BY member
) l USING (id)"""

FRIEND_COUNTS_SQL = f"""
WITH f AS (SELECT src, dst FROM {FRIENDSHIPS} WHERE src <> dst),
nb AS (SELECT src AS id, dst AS w FROM f UNION SELECT dst AS id, src AS w FROM f)
SELECT v.id, v.ego_id,
       (SELECT count(*) FROM nb WHERE nb.id = v.id)::BIGINT AS friends,
       (SELECT count(*) FROM f WHERE f.src = v.id)::BIGINT AS outgoing,
       (SELECT count(*) FROM f WHERE f.dst = v.id)::BIGINT AS incoming
FROM {VERTICES} v"""

CIRCLE_SIZES_SQL = f"""
SELECT c.ego_id, c.circle_pos, c.circle, len(c.members)::BIGINT AS listed,
       (SELECT count(DISTINCT m.member) FROM {MEMBERSHIPS} m
        WHERE m.ego_id = c.ego_id AND m.circle_pos = c.circle_pos)::BIGINT AS members
FROM {CIRCLES} c"""

EGO_NETWORK_SUMMARY_SQL = f"""
WITH v AS {VERTICES}
SELECT e.ego_id,
  (SELECT count(*) FROM v WHERE v.ego_id = e.ego_id)::BIGINT AS vertices,
  (SELECT count(*) FROM {FRIENDSHIPS} f JOIN v ON f.src = v.id WHERE v.ego_id = e.ego_id)::BIGINT AS friendships,
  (SELECT count(*) FROM {CIRCLES} c WHERE c.ego_id = e.ego_id)::BIGINT AS circles,
  (SELECT count(*) FROM {MEMBERSHIPS} m WHERE m.ego_id = e.ego_id)::BIGINT AS memberships,
  (SELECT count(*) FROM ({AUDIT_FEATURE_WIDTH_SQL}) a WHERE a.ego_id = e.ego_id)::BIGINT AS bad_width,
  (SELECT count(*) FROM ({AUDIT_EDGE_SYMMETRY_SQL}) s WHERE s.ego_id = e.ego_id)::BIGINT AS asymmetric_pairs
FROM (SELECT DISTINCT ego_id FROM ego_node_flags) e"""


_PAIRS = f"""(
  SELECT DISTINCT least(from_id, to_id) AS a, greatest(from_id, to_id) AS b FROM ego_edges
  WHERE from_id <> to_id AND from_id IN (SELECT id FROM {VERTICES}) AND to_id IN (SELECT id FROM {VERTICES}))"""

SUGGEST_FRIENDS_SQL = f"""
WITH pairs AS {_PAIRS},
sides AS (SELECT a AS id, b AS friend FROM pairs UNION ALL SELECT b, a FROM pairs),
common AS (
  SELECT x.id, y.friend AS suggested_id, count(*)::BIGINT AS common_friends
  FROM sides x JOIN sides y ON x.friend = y.id AND x.id <> y.friend GROUP BY ALL),
known AS (
  SELECT id, friend FROM sides UNION SELECT id, ego_id FROM {VERTICES} UNION SELECT ego_id, id FROM {VERTICES}),
ranked AS (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY common_friends DESC, suggested_id)::INTEGER AS rank,
         suggested_id, common_friends
  FROM common WHERE (id, suggested_id) NOT IN (SELECT (id, friend) FROM known))
SELECT * FROM ranked WHERE rank <= 10"""

CIRCLE_TRAITS_SQL = f"""
WITH held AS (
  SELECT DISTINCT node_id, ego_id, name AS attribute, value_id
  FROM {NODES} n JOIN feature_names f ON coalesce(n.tok[f.pos + 1] <> '0', false)),
members AS (
  SELECT DISTINCT ego_id, circle_pos, circle, member
  FROM (SELECT ego_id, circle_pos, circle, unnest(members) AS member FROM {CIRCLES})
  WHERE member IN (SELECT id FROM {VERTICES})),
counted AS (
  SELECT m.ego_id, circle_pos, circle, attribute, value_id, count(*) AS holders
  FROM members m JOIN held h ON h.node_id = m.member GROUP BY ALL),
best AS (
  SELECT * FROM counted
  QUALIFY row_number() OVER (PARTITION BY ego_id, circle_pos, attribute ORDER BY holders DESC, value_id) = 1),
people AS (SELECT ego_id, count(*) AS n FROM {VERTICES} GROUP BY ego_id),
sizes AS (SELECT ego_id, circle_pos, count(*) AS members FROM members GROUP BY ALL)
SELECT b.ego_id, b.circle_pos, b.attribute, b.circle, b.value_id, s.members::BIGINT AS members, b.holders::BIGINT AS holders,
       b.holders / s.members::DOUBLE AS share,
       (SELECT count(*) FROM held h WHERE h.ego_id = b.ego_id AND h.value_id = b.value_id) / p.n::DOUBLE AS network_share
FROM best b JOIN sizes s USING (ego_id, circle_pos) LEFT JOIN people p ON p.ego_id = b.ego_id"""

FRIEND_SIMILARITY_SQL = f"""
WITH held AS (
  SELECT node_id, ego_id, name, arg_max(value_id, pos) AS v
  FROM {NODES} n JOIN feature_names f ON coalesce(n.tok[f.pos + 1] <> '0', false) GROUP BY node_id, ego_id, name),
friends AS (
  SELECT x.name, count(*) AS n, avg((x.v = y.v)::INTEGER) AS share
  FROM {_PAIRS} p JOIN held x ON x.node_id = p.a JOIN held y ON y.node_id = p.b AND y.name = x.name GROUP BY x.name),
network AS (
  SELECT x.name, avg((x.v = y.v)::INTEGER) AS share
  FROM held x JOIN held y ON y.ego_id = x.ego_id AND y.name = x.name AND x.node_id < y.node_id GROUP BY x.name)
SELECT d.name AS attribute, coalesce(f.n, 0)::BIGINT AS friend_pairs, f.share AS friend_share, w.share AS network_share
FROM (SELECT DISTINCT name FROM feature_names) d LEFT JOIN friends f USING (name) LEFT JOIN network w USING (name)"""
