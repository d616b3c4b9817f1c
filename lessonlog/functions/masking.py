"""Phone masking and user-name repair, the two edits of the cleaner."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lessonlog.schema import PHONE, USERNAME


def mask_phone(phone: Column) -> Column:
    """Keep the first three and the last four digits of an 11-digit phone.

    NULL stays NULL and empty stays empty. A value of exactly 10 characters
    with 'xxx' as characters 4-6 is already masked and stays. A value of 11 or
    more characters becomes characters 1-3, 'xxx', characters 8-11; anything
    else becomes 'xxx'. Lengths count Unicode code points, so masking twice
    equals masking once.
    """
    n = F.length(phone)
    return (
        F.when(phone.isNull(), F.lit(None).cast("string"))
        .when(n == 0, phone)
        .when((n == 10) & (F.substring(phone, 4, 3) == "xxx"), phone)
        .when(n >= 11, F.concat(F.substring(phone, 1, 3), F.lit("xxx"), F.substring(phone, 8, 4)))
        .otherwise(F.lit("xxx"))
    )


def repair_username(name: Column) -> Column:
    """Remove every line feed from a user name unless it is empty or 'Null'."""
    return F.when(name.isin("", "Null"), name).otherwise(F.replace(name, F.lit("\n"), F.lit("")))


def clean_fields_line(fields: Column) -> Column:
    """Rejoin 17 split fields with tabs, user name repaired and phone masked.

    The other fields pass through byte for byte. Split fields are never NULL,
    so ``concat_ws`` keeps every position.
    """
    return F.concat_ws(
        "\t",
        F.get(fields, 0),
        repair_username(F.get(fields, USERNAME)),
        F.slice(fields, USERNAME + 2, PHONE - USERNAME - 1),
        mask_phone(F.get(fields, PHONE)),
        F.slice(fields, PHONE + 2, 17 - PHONE - 1),
    )
