"""Role-dependent reads of the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import policies


def governed_customers(dim: DataFrame, role: str | None) -> DataFrame:
    """The dimension as ``role`` may see it: the row filter, then both masks."""
    visible = dim.where(policies.row_visible("state", role))
    return visible.select(
        *[
            policies.mask_email("email", role).alias(c)
            if c == "email"
            else policies.mask_phone("phone", role).alias(c)
            if c == "phone"
            else F.col(c)
            for c in dim.columns
        ]
    )


def column_by_role(dim: DataFrame, column: str, roles: list[str]) -> DataFrame:
    """(role, customer_sk, column) for every version, once per role, masked per role."""
    mask = {"email": policies.mask_email, "phone": policies.mask_phone}[column]
    frames = [
        dim.select(F.lit(r).alias("role"), "customer_sk", mask(column, r).alias(column))
        for r in roles
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def visible_rows_by_role(dim: DataFrame, roles: list[str]) -> DataFrame:
    """(role, customer_sk, state) of the versions each role may see."""
    frames = [
        dim.where(policies.row_visible("state", r)).select(
            F.lit(r).alias("role"), "customer_sk", "state"
        )
        for r in roles
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
