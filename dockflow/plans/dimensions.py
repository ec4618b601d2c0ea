"""Dimension jobs: surrogate keys, first and refreshed type-2 dimensions,
point-in-time reads and governed serving of the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.policies import ADMIN_ROLE
from dockflow.operators import governance, scd2
from dockflow.operators.keys import assign_keys
from dockflow.plans.loads import (
    FirstLoad,
    RefreshedLoad,
    first_dimension_cte,
    first_load_sql,
    refreshed_sql,
)
from dockflow.sources.warehouse import Warehouse, ensure_checkpoint_dir, new_root

UNPRIVILEGED_ROLE = "ANALYST"
ROLES = [ADMIN_ROLE, UNPRIVILEGED_ROLE]
AS_OF_DAY = "2024-07-10"


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean customer row numbered 1..n in customer_id order."""
    ensure_checkpoint_dir(spark)
    return assign_keys(FirstLoad(spark, folder).customers, ["customer_id"], "customer_sk")


def _stored(spark: SparkSession, name: str, dims: list[tuple[str, DataFrame]]) -> Warehouse:
    """Write dimension versions in order (one version each) into a fresh root."""
    wh = Warehouse(spark, new_root(spark, name))
    for i, (table, dim) in enumerate(dims):
        wh.write_version(dim, f"gold/{table}", i)
    return wh


def dim_customers_initial(spark: SparkSession, folder: str) -> DataFrame:
    wh = _stored(spark, "dim_customers", [("dim_customers", FirstLoad(spark, folder).dim_customers)])
    return wh.read_version("gold/dim_customers")


def dim_employees_initial(spark: SparkSession, folder: str) -> DataFrame:
    wh = _stored(spark, "dim_employees", [("dim_employees", FirstLoad(spark, folder).dim_employees)])
    return wh.read_version("gold/dim_employees")


def _refreshed_dimension(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Store the first-load dimension, then its type-2 successor, and read it back."""
    first = FirstLoad(spark, folder)
    wh = Warehouse(spark, new_root(spark, table))
    wh.write_version(getattr(first, table), f"gold/{table}", 0)
    state = RefreshedLoad(spark, folder, first=first)
    feed, key, sk, tracked = {
        "dim_customers": ("customers", "customer_id", "customer_sk", ["city", "segment"]),
        "dim_employees": ("employees", "employee_id", "employee_sk", ["role"]),
    }[table]
    source = getattr(state, feed).distinct()
    nxt = scd2.scd2_apply(wh.read_version(f"gold/{table}", 0), source, key, tracked, sk, state.run_date)
    wh.write_version(nxt, f"gold/{table}", 1)
    return wh.read_version(f"gold/{table}", 1)


def scd2_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_dimension(spark, folder, "dim_customers")


def scd2_employees(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_dimension(spark, folder, "dim_employees")


def scd2_all(spark: SparkSession, folder: str) -> DataFrame:
    """Version customers, then employees; report active and closed versions."""
    out = None
    for table in ("dim_customers", "dim_employees"):
        dim = _refreshed_dimension(spark, folder, table)
        part = dim.agg(
            F.count_if(F.col("is_active")).alias("active_versions"),
            F.count_if(~F.col("is_active")).alias("closed_versions"),
        ).select(F.lit(table).alias("dimension"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions valid on 2024-07-10, read from the refreshed history."""
    return scd2.versions_as_of(scd2_customers(spark, folder), AS_OF_DAY)


def mask_email(spark: SparkSession, folder: str) -> DataFrame:
    dim = dim_customers_initial(spark, folder)
    return governance.column_by_role(dim, "email", ROLES)


def mask_phone(spark: SparkSession, folder: str) -> DataFrame:
    dim = dim_customers_initial(spark, folder)
    return governance.column_by_role(dim, "phone", ROLES)


def row_access(spark: SparkSession, folder: str) -> DataFrame:
    dim = dim_customers_initial(spark, folder)
    return governance.visible_rows_by_role(dim, ROLES)


def governed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The refreshed customer dimension as the unprivileged role reads it."""
    return governance.governed_customers(scd2_customers(spark, folder), UNPRIVILEGED_ROLE)



# Reference SQL (DuckDB) of the jobs above.

_DIMS = [
    first_dimension_cte("customers", "customer_sk"),
    first_dimension_cte("employees", "employee_sk"),
]

SURROGATE_KEYS_SQL = first_load_sql(
    "SELECT * EXCLUDE (effective_date, end_date, is_active) FROM dim_customers", extra=_DIMS
)
DIM_CUSTOMERS_INITIAL_SQL = first_load_sql("SELECT * FROM dim_customers", extra=_DIMS)
DIM_EMPLOYEES_INITIAL_SQL = first_load_sql("SELECT * FROM dim_employees", extra=_DIMS)

MASK_EMAIL_SQL = first_load_sql(
    "SELECT 'SYSADMIN' AS role, customer_sk, email FROM dim_customers UNION ALL "
    "SELECT 'ANALYST', customer_sk, '****@masked.com' FROM dim_customers",
    extra=_DIMS,
)
MASK_PHONE_SQL = first_load_sql(
    "SELECT 'SYSADMIN' AS role, customer_sk, phone FROM dim_customers UNION ALL "
    "SELECT 'ANALYST', customer_sk, 'XXXXXX' FROM dim_customers",
    extra=_DIMS,
)
ROW_ACCESS_SQL = first_load_sql(
    "SELECT 'SYSADMIN' AS role, customer_sk, state FROM dim_customers UNION ALL "
    "SELECT 'ANALYST', customer_sk, state FROM dim_customers WHERE state = 'AP'",
    extra=_DIMS,
)

SCD2_CUSTOMERS_SQL = refreshed_sql("SELECT * FROM scd2_customers", dimensions=True)
SCD2_EMPLOYEES_SQL = refreshed_sql("SELECT * FROM scd2_employees", dimensions=True)
SCD2_ALL_SQL = refreshed_sql(
    """
SELECT 'dim_customers' AS dimension, count(*) FILTER (WHERE is_active) AS active_versions,
       count(*) FILTER (WHERE NOT is_active) AS closed_versions FROM scd2_customers
UNION ALL
SELECT 'dim_employees', count(*) FILTER (WHERE is_active), count(*) FILTER (WHERE NOT is_active)
FROM scd2_employees
""",
    dimensions=True,
)
CUSTOMER_AS_OF_SQL = refreshed_sql(
    "SELECT * FROM scd2_customers WHERE effective_date <= DATE '2024-07-10' "
    "AND (end_date IS NULL OR end_date > DATE '2024-07-10')",
    dimensions=True,
)
GOVERNED_CUSTOMERS_SQL = refreshed_sql(
    "SELECT * REPLACE ('****@masked.com' AS email, 'XXXXXX' AS phone) FROM scd2_customers "
    "WHERE state = 'AP'",
    dimensions=True,
)
