"""DuckDB reference SQL for the re-identification risk queries."""

from __future__ import annotations

from cloakroom.queries.common_sql import latest_per_customer_sql

_GENERALIZED_CUSTOMERS = f"""(
    SELECT gender, (year(birth_date) // 10 * 10)::INT AS birth_decade, left(postcode, 2) AS postcode_area, segment
    FROM {latest_per_customer_sql("customer_records")}
)"""

GROUP_SIZES = """
SELECT gender, year(birth_date)::INT AS birth_year, postcode, count(*) AS row_count, count(DISTINCT id) AS id_count,
    count(DISTINCT id) < 5 AS at_risk
FROM customer_records WHERE id IS NOT NULL GROUP BY ALL
"""

ATTRIBUTE_DISCLOSURE = f"""
WITH customers AS (FROM {_GENERALIZED_CUSTOMERS} WHERE segment IS NOT NULL),
overall AS (SELECT segment, count(*) / (SELECT count(*) FROM customers) AS share FROM customers GROUP BY segment),
grouped AS (
    SELECT gender, birth_decade, postcode_area, count(*) AS id_count, count(DISTINCT segment) AS segment_count,
        histogram(segment) AS counts
    FROM customers GROUP BY ALL
)
SELECT * EXCLUDE (counts), list_max(map_values(counts)) / id_count AS top_share,
    (SELECT sum(abs(coalesce(counts[segment], 0) / id_count - share)) / 2 FROM overall) AS distance
FROM grouped
"""

LINKAGE_RISK = """
SELECT p.record_id, count(DISTINCT r.id) AS candidate_count,
    (candidate_count = 1 AND min(r.id) = min(p.id)) IS TRUE AS singled_out
FROM protected_customers p LEFT JOIN customer_records r USING (gender, birth_date, postcode) GROUP BY p.record_id
"""

GENERALIZATION_LEVELS = f"""
WITH customers AS {latest_per_customer_sql("customer_records")},
levels AS (
    SELECT (way // 8)::INT AS birth_level, (way // 2 % 4)::INT AS postcode_level, (way % 2)::INT AS gender_level
    FROM range(32) ways(way)
), sizes AS (
    SELECT levels.*, count(*) AS size FROM levels, customers
    GROUP BY birth_level, postcode_level, gender_level,
        [birth_date - DATE '1970-01-01', year(birth_date), year(birth_date) // 10, 0][birth_level + 1],
        [postcode, left(postcode, 3), left(postcode, 2), ''][postcode_level + 1],
        [gender, ''][gender_level + 1]
), ways AS (
    SELECT birth_level, postcode_level, gender_level, coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS suppressed,
        20 * suppressed <= (SELECT count(*) FROM customers) AS feasible
    FROM levels NATURAL LEFT JOIN sizes GROUP BY birth_level, postcode_level, gender_level
)
SELECT *, feasible AND 1 = (
    SELECT count(*) FROM ways finer WHERE finer.feasible AND finer.birth_level <= ways.birth_level
        AND finer.postcode_level <= ways.postcode_level AND finer.gender_level <= ways.gender_level) AS minimal
FROM ways
"""

GENERALIZED_RELEASE = f"""
SELECT *, count(*) OVER (PARTITION BY gender, birth_decade, postcode_area) AS group_size
FROM {_GENERALIZED_CUSTOMERS} QUALIFY group_size >= 5
"""
