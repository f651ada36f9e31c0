"""Exact duplicates by chunk recipes, with DataFrame functions only.

A text is cut into chunks at places that its own characters choose. Each distinct
chunk gets one number, verified by three independent values (SHA-256, a second
hash and the length), and a text becomes the ordered list of its chunks' numbers.
Texts are equal when their lists are. Only digests and numbers are shuffled: a
long text is read once where it lies and never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.session import checkpoint_dir, settled

# A chunk ends after a letter pair that is rare enough in running text, from 1,024 characters on, or at 8,192.
CUT = r"(?s).{1023,8190}?(?:[.!?]\s|\n).|.{1,8192}"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", cut: str = CUT) -> DataFrame:
    """`id_col`, `keep_id`, `group_size`, `kept` and `text_sha256` of every document.

    Of equal texts the document with the largest id stays. Texts are compared
    character by character, without any change; null counts as the empty text. Ids
    are unique; other columns of `docs` are not read. `cut` is the pattern of a
    chunk: it must match at any place and consume every character.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    chunk = F.transform(
        F.regexp_extract_all(text, F.lit(cut), F.lit(0)),
        lambda c: F.struct(F.unhex(F.sha2(c, 256)).alias("sha"), F.xxhash64(c).alias("second"), F.length(c).alias("chars")),
    )
    recipes = docs.select(
        F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("text_sha"), chunk.alias("chunks")
    ).checkpoint()
    uses = recipes.select("id", F.posexplode("chunks").alias("at", "chunk")).select("id", "at", "chunk.*")
    key = ["sha", "second", "chars"]
    numbers = settled(uses.groupBy(*key).agg(F.min(F.struct("id", "at")).alias("number")))
    lists = (
        uses.join(numbers, key).groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("at", "number"))).getField("number").alias("recipe"))
    )
    listed = recipes.select("id", "text_sha").join(lists, "id", "left").select(
        "id", "text_sha", F.coalesce("recipe", F.array().cast(lists.schema["recipe"].dataType)).alias("recipe")
    ).checkpoint()
    groups = settled(listed.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    return listed.join(groups, "recipe").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha")).alias("text_sha256"),
    )
