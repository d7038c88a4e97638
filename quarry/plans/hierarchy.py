"""Reporting lines of staff as a graph: loops, connected groups and
root-to-leaf salary sums and headcounts.  All are iterated joins (see
``quarry.operators.graphs``), so long chains cost log-many rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graphs import connected_components, detect_cycles, path_sums, subtree_totals
from quarry.sources.tables import read_table

# Salary-sum target for the root-to-leaf path check.
PATH_TARGET = 500000

REPORTING_LOOPS_SQL = """
WITH RECURSIVE nxt AS (SELECT s.id, m.id AS nid FROM staff s LEFT JOIN staff m ON s.manager_id = m.id),
n AS (SELECT count(*) AS n FROM staff),
walk(start, cur, steps) AS (
    SELECT id, id, 0 FROM staff
    UNION ALL
    SELECT w.start, x.nid, w.steps + 1 FROM walk w JOIN nxt x ON x.id = w.cur
    WHERE x.nid IS NOT NULL AND w.steps < (SELECT n FROM n)
)
SELECT start AS id, coalesce(bool_or(cur = start AND steps > 0), false) AS in_loop,
       max(steps) >= (SELECT n FROM n) AS reaches_loop,
       CASE WHEN max(steps) >= (SELECT n FROM n) THEN NULL ELSE max(steps) END::BIGINT AS depth
FROM walk GROUP BY start
"""


def reporting_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: on a loop of manager pointers, reaching one, and steps to the top otherwise."""
    staff = read_table(spark, data_dir, "staff").select("id", "manager_id")
    return detect_cycles(staff, "id", "manager_id").select("id", "in_loop", "reaches_loop", "depth")


REPORTING_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT s.id AS a, m.id AS b FROM staff s JOIN staff m ON s.manager_id = m.id),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
lab(id, comp) AS (
    SELECT id, id FROM staff
    UNION
    SELECT u.a, lab.comp FROM lab JOIN u ON u.b = lab.id WHERE lab.comp < u.a
),
c AS (SELECT id, min(comp) AS component FROM lab GROUP BY id)
SELECT id, component, (count(*) OVER (PARTITION BY component))::BIGINT AS size FROM c
"""


def reporting_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of staff linked by reporting lines (direction ignored), named by smallest id."""
    staff = read_table(spark, data_dir, "staff").select("id", "manager_id")
    ids = staff.select("id")
    edges = staff.join(ids.select(F.col("id").alias("manager_id")), "manager_id", "left_semi").select(
        F.col("id").alias("src"), F.col("manager_id").alias("dst")
    )
    return connected_components(ids, edges).select("id", "component", "size")


SALARY_PATH_SUMS_SQL = f"""
WITH RECURSIVE t(root, id, total) AS (
    SELECT id, id, coalesce(salary, 0) FROM staff WHERE manager_id IS NULL
    UNION ALL
    SELECT t.root, s.id, t.total + coalesce(s.salary, 0) FROM t JOIN staff s ON s.manager_id = t.id
)
SELECT root AS root_id, count(*)::BIGINT AS leaves, max(total)::BIGINT AS max_path,
       bool_or(total = {PATH_TARGET}) AS has_target
FROM t WHERE NOT EXISTS (SELECT 1 FROM staff c WHERE c.manager_id = t.id)
GROUP BY root
"""


def salary_path_sums(spark: SparkSession, data_dir: str, target: int = PATH_TARGET) -> DataFrame:
    """Per top manager: leaves below, largest root-to-leaf salary sum, and whether some path hits ``target``."""
    staff = read_table(spark, data_dir, "staff").select("id", "manager_id", "salary")
    return path_sums(staff, "id", "manager_id", "salary", target).select("root_id", "leaves", "max_path", "has_target")


MANAGER_ROLLUP_SQL = """
WITH RECURSIVE e AS (SELECT id, manager_id AS boss FROM staff WHERE manager_id IN (SELECT id FROM staff)),
r(boss, id) AS (SELECT boss, id FROM e UNION SELECT e.boss, r.id FROM r JOIN e ON e.id = r.boss)
SELECT r.boss AS id, (count(*) FILTER (WHERE s.manager_id = r.boss))::BIGINT AS direct, count(*)::BIGINT AS reports,
       coalesce(sum(s.salary), 0)::BIGINT AS payroll
FROM r JOIN staff s ON s.id = r.id WHERE r.boss <> r.id GROUP BY r.boss
"""


def manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager: direct reports, all reports at any level, and the salaries of all reports.

    Nobody is their own report; on a loop of managers each reports to every other.
    """
    staff = read_table(spark, data_dir, "staff").select("id", "manager_id", "salary")
    direct = staff.where(F.col("manager_id") != F.col("id")).groupBy(F.col("manager_id").alias("id")).agg(
        F.count(F.lit(1)).alias("direct")
    )
    below = subtree_totals(staff, "id", "manager_id", "salary").where(F.col("below") > 0)
    return below.join(direct, "id").select("id", "direct", F.col("below").alias("reports"), F.col("total").alias("payroll"))
