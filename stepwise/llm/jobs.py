"""One function per job over a folder of tables (`documents`, `labels`, `benchmark`)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm import id_files, language, quality, toxicity
from stepwise.llm.decontaminate import contamination
from stepwise.llm.exact_duplicates import exact_duplicates
from stepwise.llm.labelled import fold, labelled_texts
from stepwise.llm.near_duplicates import near_duplicate_classes
from stepwise.llm.pieces import encode_pieces
from stepwise.llm.ranked_search import search_index, write_index
from stepwise.llm.repeated_passages import repeated_passages
from stepwise.llm.repeated_strings import cut_parts, repeated_strings
from stepwise.llm.resampling import bucket_gains, draw_similar
from stepwise.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _with_fold(scored: DataFrame, held_out: Column) -> DataFrame:
    """The scores with `held_out` right after the id."""
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts, of which the document with the largest id stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores, learnt from the labelled documents outside one fold of five."""
    docs, held_out = _table(spark, data_dir, "documents"), fold("doc_id", 5, 0)
    examples = labelled_texts(docs, _table(spark, data_dir, "labels"), "quality", held_out, quality.EXAMPLES)
    return _with_fold(quality.score_quality(docs, quality.fit_quality(examples)), held_out)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores, learnt from the labelled documents outside one fold of four."""
    docs, held_out = _table(spark, data_dir, "documents"), fold("doc_id", 4, 2)
    examples = labelled_texts(docs, _table(spark, data_dir, "labels"), "toxic", held_out, toxicity.EXAMPLES)
    return _with_fold(toxicity.score_toxicity(docs, toxicity.fit_toxicity(examples)), held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items."""
    return contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from those outside one fold of three."""
    docs, held_out = _table(spark, data_dir, "documents"), fold("doc_id", 3, 1)
    examples = labelled_texts(docs, docs, "lang", held_out, language.EXAMPLES)
    return _with_fold(language.identify_language(docs, language.fit_language(examples)), held_out)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's SentencePiece ids, with a tenth of the merges dropped."""
    return encode_pieces(_table(spark, data_dir, "documents"), piece_model(tokenizer_dir))


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The SentencePiece model in the folder, which is TOKENIZER_DIR unless given."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def id_file_checksums(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as coded token ids, read the files back and digest each document's ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = scratch_path(spark, "ids")
    id_files.write_ids(_table(spark, data_dir, "documents"), tokenizer, 2, path)
    return id_files.id_checksums(spark, path)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that stand in several documents."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item, over a newly written index of all documents."""
    path = scratch_path(spark, "search-index")
    write_index(_table(spark, data_dir, "documents"), path)
    return search_index(spark, path, _table(spark, data_dir, "benchmark"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance for a corpus that reads like the benchmark, and the twentieth that is drawn."""
    docs = _table(spark, data_dir, "documents")
    return draw_similar(docs, bucket_gains(docs, _table(spark, data_dir, "benchmark")))


def cut_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes when every string of 100 bytes stays only where it stands first, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents")
    cut = cut_parts(docs, repeated_strings(docs, 100))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
