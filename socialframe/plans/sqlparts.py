"""SQL fragments shared by the SQL texts of the analyses (DuckDB dialect), used by the tests."""

# One profile per person_id: the greatest row by (name, nationality,
# country_code, hobby), nulls lowest, strings by code point.
PROFILES_CTE = """profiles AS (
  SELECT DISTINCT ON (person_id) person_id, name, nationality, country_code, hobby
  FROM people
  ORDER BY person_id, name DESC NULLS LAST, nationality DESC NULLS LAST,
           country_code DESC NULLS LAST, hobby DESC NULLS LAST)"""

# Undirected degree over both endpoints; self-loops count twice.
DEGREES_CTE = """degrees AS (
  SELECT person_id, count(*)::BIGINT AS degree
  FROM (SELECT person_a AS person_id FROM friendships
        UNION ALL SELECT person_b FROM friendships) e
  GROUP BY person_id)"""

# The friendship graph as a simple undirected graph, both orientations.
ADJACENCY_CTE = """adj AS (
  SELECT DISTINCT person_a AS src, person_b AS dst FROM friendships WHERE person_a <> person_b
  UNION
  SELECT DISTINCT person_b, person_a FROM friendships WHERE person_a <> person_b)"""
