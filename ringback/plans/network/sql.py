"""DuckDB reference queries for graph jobs. Core numbers are tested by k-core peeling instead."""

from ringback.operators.sql import SUBSCRIBER_ROWS

_GRAPH_CTE = f"""
    edges AS MATERIALIZED (
        SELECT DISTINCT calling_number AS a, called_number AS b FROM {SUBSCRIBER_ROWS}
        WHERE calling_number <> called_number),
    links AS MATERIALIZED (SELECT a, b FROM edges INTERSECT SELECT b, a FROM edges),
    contacts AS MATERIALIZED (SELECT a, count(*) AS n FROM links GROUP BY a)"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTE},
labels(a, label) USING KEY (a) AS (
    SELECT a, a FROM contacts
    UNION ALL
    (SELECT links.b, min(changed.label)
     FROM labels changed JOIN links ON links.a = changed.a
     JOIN recurring.labels held ON held.a = links.b
     WHERE changed.label < held.label GROUP BY links.b))
SELECT a AS phone_number, label AS circle_id, count(*) OVER circle AS circle_size,
       (sum(n) OVER circle // 2)::BIGINT AS circle_links
FROM labels JOIN contacts USING (a) WINDOW circle AS (PARTITION BY label)
"""


def _label_propagation_step_cte(step: int) -> str:
    return f"""
    labels_{step + 1} AS MATERIALIZED (
        SELECT b AS a, label FROM voters JOIN labels_{step} USING (a) GROUP BY b, label
        QUALIFY row_number() OVER (PARTITION BY b ORDER BY count(*) DESC, label) = 1)"""


COMMUNITIES = f"""
WITH {_GRAPH_CTE},
labels_0 AS (SELECT a, a AS label FROM contacts),
voters AS MATERIALIZED (SELECT a, b FROM links UNION ALL SELECT a, a FROM contacts),
{",".join(map(_label_propagation_step_cte, range(10)))}
SELECT a AS phone_number, label AS community, count(*) OVER (PARTITION BY label) AS community_size
FROM labels_10
"""


def _pagerank_step_cte(step: int) -> str:
    return f"""
    scores_{step + 1} AS MATERIALIZED (
        SELECT a, callees, size, 0.15 / size + 0.85 * (coalesce(received, 0)
            + coalesce(sum(score) FILTER (callees = 0) OVER (), 0) / size) AS score
        FROM scores_{step} LEFT JOIN (
            SELECT b AS a, sum(score / callees) AS received
            FROM edges JOIN scores_{step} USING (a) GROUP BY b) USING (a))"""


PAGERANK_SCORES = f"""
WITH {_GRAPH_CTE},
numbers AS MATERIALIZED (
    SELECT a, count(*) FILTER (placed) AS callees, count(*) FILTER (NOT placed) AS callers
    FROM (SELECT a, true AS placed FROM edges UNION ALL SELECT b, false FROM edges) GROUP BY a),
scores_0 AS MATERIALIZED (
    SELECT a, callees, count(*) OVER () AS size, 1 / count(*) OVER () AS score FROM numbers),
{",".join(map(_pagerank_step_cte, range(20)))}
SELECT a AS phone_number, callers, score FROM scores_20 JOIN numbers USING (a)
"""

SHARED_CONTACTS = f"""
WITH {_GRAPH_CTE},
sized AS MATERIALIZED (
    SELECT link.a, link.b, low.n AS low_contacts, high.n AS high_contacts,
           if(low.n <= high.n, link.a, link.b) AS near, if(low.n <= high.n, link.b, link.a) AS far
    FROM links link JOIN contacts low ON low.a = link.a JOIN contacts high ON high.a = link.b
    WHERE link.a < link.b),
near_contacts AS MATERIALIZED (
    SELECT sized.*, links.b AS contact FROM sized JOIN links ON links.a = near)
SELECT own.a AS low_number, own.b AS high_number, low_contacts, high_contacts,
       count(links.a) AS shared_contacts,
       shared_contacts / greatest(low_contacts + high_contacts - 2 - shared_contacts, 1) AS overlap
FROM near_contacts own LEFT JOIN links ON links.a = far AND links.b = contact
GROUP BY own.a, own.b, low_contacts, high_contacts
"""
