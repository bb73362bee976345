"""Token counts of texts, with a cache of counts by content.

Every text has a digest of its content, null read as empty, and every tokenizer one of
its file. The cache is a table of counts under both digests. Texts found there are not
encoded again; of the others each distinct text is encoded once, and its count is appended
to the cache. So a corpus that grows, repeats texts or is counted again costs only what is new.

Counts are those of the tokenizer's own library, without added begin or end tokens: a
``.json`` file is read by tokenizers and a ``.model`` file by sentencepiece. Special
strings inside a text count as the library reads them. Byte-level BPE files whose merges
rank their vocabulary, which tokenizers encodes slowly, go through tiktoken: it yields the
same tokens.
"""

from __future__ import annotations

import functools
import hashlib
import json
import posixpath
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barlake.plans.sinks import fresh_folder

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"

#: How byte-level BPE cuts a text into pieces before merging.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranked_encoding(spec: dict) -> tiktoken.Encoding | None:
    """The same tokenizer for tiktoken, if the file describes plain byte-level BPE."""
    model, cut, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
    plain = not spec["normalizer"] and not spec["truncation"] and _BYTE_LEVEL.items() <= cut.items() and model["type"] == "BPE"
    odd = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
    if not plain or any(model.get(k) for k in odd) or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        return None
    vocabulary, special = model["vocab"], {t["content"]: t["id"] for t in added}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model["merges"]]
    if any(vocabulary[m] != 256 + i for i, m in enumerate(merged)):
        return None
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in piece): rank for piece, rank in vocabulary.items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=2)
def _counter(version: str, shared: Broadcast) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each text; a worker builds it once."""
    name, content = shared.value
    if name.endswith(".model"):
        pieces = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    ranked = _ranked_encoding(json.loads(content))

    @functools.cache
    def library() -> Tokenizer:
        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def count(text: str) -> int:
        try:
            if ranked:
                return len(ranked.encode(text, allowed_special="all"))
        except ValueError:  # tiktoken can't cut a run of about a million white-space characters
            pass
        return len(library().encode(text, add_special_tokens=False))

    return lambda texts: [count(t) for t in texts]


def _read_cache(spark: SparkSession, path: str, version: str) -> DataFrame:
    """The counts stored for one tokenizer; a text that two jobs counted at once is there once."""
    stored = spark.read.schema(CACHE_SCHEMA).parquet(path).where(F.col("tokenizer") == version)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, tokenizer: str, cache: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a tokenizer file that the driver can read; executors get its
    content. ``cache`` is a folder in shared storage, made on first use; without one the
    counts are kept in a new folder of the shared work folder. A null or empty text has no
    bytes and no tokens. Repeated documents are returned each.
    """
    spark = documents.sparkSession
    content = Path(tokenizer).read_bytes()
    version = hashlib.sha256(content).hexdigest()
    shared = spark.sparkContext.broadcast((tokenizer, content))
    cache = cache or posixpath.join(fresh_folder(spark, "token-counts"), "counts")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    body = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select(F.col(doc_id).alias("id"), body.alias("body")).withColumn("digest", F.unhex(F.md5("body")))

    @F.arrow_udf("bigint")
    def tokens_of(batch: pa.Array) -> pa.Array:
        return pa.array(_counter(version, shared)(batch.to_pylist()), pa.int64())

    new = texts.select("digest", "body").join(_read_cache(spark, cache, version), "digest", "left_anti").dropDuplicates(["digest"])
    new.select(F.lit(version).alias("tokenizer"), "digest", tokens_of("body").alias("n_tokens")).write.mode("append").parquet(cache)

    sizes = texts.select("id", "digest", F.octet_length("body").cast("bigint").alias("n_bytes"))
    return sizes.join(_read_cache(spark, cache, version), "digest").select(F.col("id").alias(doc_id), "n_bytes", "n_tokens")
