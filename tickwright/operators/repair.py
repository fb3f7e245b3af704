"""Repair tick records whose faulty price, volume or symbol has one plain meaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.operators.decode import parse_records, payload_text

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _plain(symbol: str) -> Column:
    """A symbol without the spaces around it and with A-Z in lower case."""
    return F.translate(F.trim(F.col(symbol)), _CAPITALS, _CAPITALS.lower())


def repair_records(records: DataFrame, book: DataFrame) -> DataFrame:
    """The records that become or stay valid ticks through at least one repair, copies included.

    - A price sent as text, such as ``"12.34"``, becomes that number, and so does a volume of digits that fits an int.
      Spaces around them are ignored.
    - A symbol that ``book`` lacks as written becomes the only one there that differs just in outer spaces or the case of A-Z.

    Times are never guessed. Adds the fields of :func:`parse_records`, repaired, and ``repaired``: the names of the repaired
    fields. Null and unreadable payloads have nothing to repair.
    """
    df = parse_records(records).where(F.col("ts").isNotNull() & F.col("symbol").isNotNull())
    # Digits that the tick schema did not take as a number were sent as text, or exceed an int.
    unread = F.col("price").isNull() | F.col("volume").isNull()
    df = df.withColumn("_text", F.when(unread, F.from_json(payload_text(), "price string, volume string")))
    price = F.when(F.col("price").isNull() & F.col("_text.price").rlike(r"^ *[0-9]+(\.[0-9]+)? *\z"), F.trim("_text.price").try_cast("double"))
    price = F.when(price < float("inf"), price)
    volume = F.when(F.col("volume").isNull() & F.col("_text.volume").rlike(r"^ *[0-9]+ *\z"), F.trim("_text.volume").try_cast("int"))

    known = book.where(F.col("symbol").isNotNull()).groupBy(_plain("symbol").alias("_plain")).agg(F.min("symbol").alias("_known"), F.max("symbol").alias("_last"))
    known = known.where("_known = _last").drop("_last")
    df = df.withColumns({"_price": price, "_volume": volume, "_plain": _plain("symbol")}).join(known, "_plain", "left")
    df = df.withColumn("_symbol", F.when(F.col("_known") != F.col("symbol"), F.col("_known")))

    fields = ("symbol", "price", "volume")
    names = F.array_compact(F.array(*[F.when(F.col(f"_{f}").isNotNull(), F.lit(f)) for f in fields]))
    df = df.withColumn("repaired", names).withColumns({f: F.coalesce(f"_{f}", f) for f in fields})
    usable = F.col("price").isNotNull() & ~F.isnan("price")
    return df.where((F.size("repaired") > 0) & usable).drop("_text", "_plain", "_known", *[f"_{f}" for f in fields]).withColumn("valid", F.lit(True))
