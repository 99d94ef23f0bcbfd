"""Conversation tables: turns in order, and conversations that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_input(turns: DataFrame, conversations: DataFrame | None, columns: dict) -> DataFrame:
    """(conv_id, turn, ``columns``, present): the turns, and one row that is not present for each conversation.

    ``conversations`` names in conv_id conversations to report even if they have no turns.  Rows without a
    conv_id are left out.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *(c.alias(k) for k, c in columns.items()), F.lit(True).alias("present"))
    if conversations is None:
        return rows
    types = dict(rows.dtypes)
    blank = [F.lit(None).cast(types[name]).alias(name) for name in ("turn", *columns)]
    marks = conversations.where("conv_id is not null").select("conv_id").distinct().select("conv_id", *blank, F.lit(False).alias("present"))
    return rows.unionByName(marks)
