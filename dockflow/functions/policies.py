"""Serving policies for the customer dimension.

The masks and the row filter are column expressions evaluated for the
reader's role, so Catalyst folds the role test into a constant. They
change what is served, never what is stored; anyone who can read the
files directly bypasses them, so they are a presentation layer, not
access control.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one role that sees real values and every row.
ADMIN_ROLE = "SYSADMIN"
# Constant masks served to every other role.
EMAIL_MASK = "****@masked.com"
PHONE_MASK = "XXXXXX"
# State visible to unprivileged roles.
VISIBLE_STATE = "AP"


def is_admin(role: str | None) -> bool:
    """Only the exact role name is privileged; a missing role is not."""
    return role == ADMIN_ROLE


def masked(c: Column | str, replacement: str, role: str | None) -> Column:
    """The stored value for the admin role, otherwise a constant (NULL too)."""
    value = F.col(c) if isinstance(c, str) else c
    return F.when(F.lit(is_admin(role)), value).otherwise(F.lit(replacement))


def mask_email(c: Column | str, role: str | None) -> Column:
    return masked(c, EMAIL_MASK, role)


def mask_phone(c: Column | str, role: str | None) -> Column:
    return masked(c, PHONE_MASK, role)


def row_visible(state: Column | str, role: str | None) -> Column:
    """Row predicate: every row for the admin role, else only the visible state.

    A NULL state or one differing in case or blanks is hidden.
    """
    s = F.col(state) if isinstance(state, str) else state
    return F.lit(is_admin(role)) | F.coalesce(s == F.lit(VISIBLE_STATE), F.lit(False))
