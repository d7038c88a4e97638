"""Staff, departments, people, addresses, customers and orders: the classic
SQL exercises (joins, anti joins, N-th highest values, per-group maxima,
duplicate keys, self joins and unions) as DataFrame jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import normalize_label
from quarry.operators import ordering
from quarry.operators.aggregates import duplicate_keys
from quarry.operators.joins import anti_join, compare_to_parent, inner_join, left_join, outer_join
from quarry.operators.sets import concat_rows
from quarry.operators.udfs import register_nth_highest
from quarry.operators.windows import top_per_group
from quarry.sources.tables import read_table

PEOPLE_WITH_ADDRESSES_SQL = """
SELECT p.person_id, p.first_name, p.last_name, a.address_id, a.city, a.state
FROM people p LEFT JOIN addresses a ON p.person_id = a.person_id
"""


def people_with_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with each of their addresses, or one row of NULLs when none is known."""
    people = read_table(spark, data_dir, "people").select("person_id", "first_name", "last_name")
    addresses = read_table(spark, data_dir, "addresses").select("person_id", "address_id", "city", "state")
    return left_join(people, addresses, ["person_id"]).select(
        "person_id", "first_name", "last_name", "address_id", "city", "state"
    )


PEOPLE_ADDRESS_OUTER_SQL = """
SELECT coalesce(p.person_id, a.person_id) AS person_id, p.first_name, p.last_name, a.address_id, a.city, a.state
FROM people p FULL OUTER JOIN addresses a ON p.person_id = a.person_id
"""


def people_address_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of people and addresses with one merged ``person_id``."""
    people = read_table(spark, data_dir, "people").select("person_id", "first_name", "last_name")
    addresses = read_table(spark, data_dir, "addresses").select("person_id", "address_id", "city", "state")
    return outer_join(people, addresses, ["person_id"]).select(
        "person_id", "first_name", "last_name", "address_id", "city", "state"
    )


SECOND_HIGHEST_SALARY_SQL = """
SELECT (SELECT DISTINCT salary FROM staff WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 1 OFFSET 1)
       AS second_highest
"""


def second_highest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second-highest distinct salary, or one NULL row."""
    return ordering.second_highest(read_table(spark, data_dir, "staff"), "salary", out="second_highest")


NTH_HIGHEST_SALARY_SQL = """
SELECT 3 AS n, (SELECT DISTINCT salary FROM staff WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 1 OFFSET 2) AS salary
UNION ALL
SELECT 1000, (SELECT DISTINCT salary FROM staff WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 1 OFFSET 999)
"""


def nth_highest_salary(spark: SparkSession, data_dir: str, ns: Sequence[int] = (3, 1000)) -> DataFrame:
    """For each ``n``, the n-th highest distinct salary (NULL when n <= 0 or too few exist)."""
    staff = read_table(spark, data_dir, "staff")
    parts = [ordering.nth_highest(staff, "salary", n, out="salary").select(F.lit(n).cast("int").alias("n"), "salary") for n in ns]
    return concat_rows(*parts)


SALARY_RANK_FUNCTION_SQL = """
WITH s AS (SELECT salary, row_number() OVER (ORDER BY salary DESC) AS n
           FROM (SELECT DISTINCT salary FROM staff WHERE salary IS NOT NULL)),
i AS (SELECT unnest(range(-1, (SELECT count(*) FROM s) + 2)) AS n)
SELECT CAST(i.n AS INT) AS n, s.salary FROM i LEFT JOIN s ON s.n = i.n
"""


def salary_rank_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register SQL function ``nth_highest_salary(n)`` and call it for every rank, and for ranks that don't exist."""
    salaries = read_table(spark, data_dir, "staff").select("salary")
    salaries.createOrReplaceTempView("staff_salaries")
    name = register_nth_highest(spark, "staff_salaries", "salary", "nth_highest_salary")
    last = salaries.where(F.col("salary").isNotNull()).distinct().count() + 1
    return spark.sql(f"SELECT n, {name}(n) AS salary FROM (SELECT CAST(id AS INT) AS n FROM range(-1, {last + 1}))")


EARNING_MORE_THAN_MANAGER_SQL = """
SELECT e.id, e.name, e.salary, e.manager_id, m.salary AS manager_salary
FROM staff e JOIN staff m ON e.manager_id = m.id WHERE e.salary > m.salary
"""


def earning_more_than_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid strictly more than their (existing) manager, with the manager's salary."""
    staff = read_table(spark, data_dir, "staff").select("id", "name", "salary", "manager_id")
    return compare_to_parent(staff, "id", "manager_id", "salary", parent_value="manager_salary").select(
        "id", "name", "salary", "manager_id", "manager_salary"
    )


DUPLICATE_EMAILS_SQL = """
SELECT lower(trim(email, ' ')) AS email, count(*)::BIGINT AS people FROM people
WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized email addresses (trimmed, lower-cased) held by two or more people."""
    people = read_table(spark, data_dir, "people").where(F.col("email").isNotNull())
    normalized = people.select(normalize_label("email").alias("email"))
    return duplicate_keys(normalized, ["email"], out="people")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT c_custkey, c_name FROM customer c
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey)
"""


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose key appears as no order's customer key (an anti join)."""
    # equal rows count once; projecting first lets the scan read two columns
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_name").distinct()
    orders = read_table(spark, data_dir, "orders").select("o_custkey")
    return anti_join(customers, orders, left_on=["c_custkey"], right_on=["o_custkey"])


DEPARTMENT_TOP_EARNERS_SQL = """
WITH s AS (SELECT s.* FROM staff s JOIN departments d ON s.department_id = d.id WHERE s.salary IS NOT NULL)
SELECT s.department_id, d.name AS department, s.id, s.name, s.salary
FROM s JOIN departments d ON s.department_id = d.id
WHERE s.salary = (SELECT max(salary) FROM s s2 WHERE s2.department_id = s.department_id)
"""


def department_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each existing department, every employee tied for its highest salary, with the department name."""
    staff = read_table(spark, data_dir, "staff").select("id", "name", "salary", "department_id")
    departments = read_table(spark, data_dir, "departments").select(
        F.col("id").alias("department_id"), F.col("name").alias("department")
    )
    known = staff.join(departments.select("department_id"), "department_id", "left_semi")
    top = top_per_group(known, ["department_id"], "salary")
    return inner_join(top, departments, ["department_id"]).select("department_id", "department", "id", "name", "salary")


CONTACTS_UNION_SQL = """
SELECT 'people' AS source, person_id AS contact_id, concat_ws(' ', first_name, last_name) AS name, email FROM people
UNION ALL
SELECT 'staff', id, name, NULL FROM staff
"""


def contacts_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and staff appended by column name into one contact list, duplicates kept."""
    people = read_table(spark, data_dir, "people").select(
        F.lit("people").alias("source"),
        F.col("person_id").alias("contact_id"),
        F.concat_ws(" ", "first_name", "last_name").alias("name"),
        "email",
    )
    staff = read_table(spark, data_dir, "staff").select(
        F.lit("staff").alias("source"), F.col("id").alias("contact_id"), "name"
    )
    return concat_rows(people, staff).select("source", "contact_id", "name", "email")


#: Table and column that refer, and table and key that they refer to.
REFERENCES = [
    ("staff", "manager_id", "staff", "id"),
    ("staff", "department_id", "departments", "id"),
    ("addresses", "person_id", "people", "person_id"),
]

BROKEN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS reference, count(*)::BIGINT AS rows, (count(*) FILTER ({column} IS NULL))::BIGINT AS empty,
    (count({column}) FILTER ({column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)))::BIGINT AS broken,
    (count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)))::BIGINT AS broken_keys
    FROM {table}"""
    for table, column, target, key in REFERENCES
)


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows point to a manager, department or person that doesn't exist, and to how many different ones.

    Rows are counted by the value they refer to first, so the join sees each value once.
    """
    reports = []
    for table, column, target, key in REFERENCES:
        values = read_table(spark, data_dir, table).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        keys = read_table(spark, data_dir, target).select(F.col(key).alias("value")).distinct().withColumn("known", F.lit(True))
        missing = F.col("value").isNotNull() & F.col("known").isNull()
        totals = values.join(keys, "value", "left").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("empty"),
            F.sum(F.when(missing, F.col("n"))).alias("broken"),
            F.count_if(missing).alias("broken_keys"),
        )
        reports.append(totals.fillna(0).select(F.lit(f"{table}.{column}").alias("reference"), "*"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
