"""Byte-level BPE: frequent words are looked up in a memory-mapped transducer, and the rest use exact BPE merging."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, pairwise
from pathlib import Path, PurePosixPath
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.merges import BpeMerger
from tallyhouse.llm.pretokens import word_offsets
from tallyhouse.llm.tasks import make_batch_udf, configure_workers
from tallyhouse.llm.transducer import Transducer
from tallyhouse.session import materialize_as_parquet, write_shared_file

Words = pa.Array | pa.ChunkedArray

DEFAULT_FILE = "byte_bpe_50k.json"
LEXICON_WORDS = 2**18
LEXICON_WORD_BYTES = 40

# Bytes that map to their own code point in a tokenizer file. The rest map, in order, to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class BpeTokenizer:
    """Column functions for encoding and decoding that match the tokenizers library given the same tokenizer file.

    Null texts and null ID lists are treated as empty. Texts of any length are encoded without truncation or extra
    tokens, and special token strings map to their IDs. Rows are processed independently, so duplicates and other
    columns don't affect the result.
    """

    spark: SparkSession
    special_ids: dict[str, int]
    vocabulary_file: str
    lexicon_file: str

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load a tokenizer without scanning a corpus.

        It runs BPE merges for every word, but saves a pass over the data if texts are encoded only once.
        ``path`` is a local tokenizer JSON file and defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.
        """
        return cls._with_lexicon(spark, path, lambda _: pa.array([], pa.binary()))

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        path: str | None = None,
        lexicon_words: int = LEXICON_WORDS,
    ) -> Self:
        """Build a tokenizer with the corpus's most frequent words precompiled. This affects speed, never token IDs."""

        def select_frequent_words(vocabulary_file: str) -> Words:
            texts = docs.select(F.make_valid_utf8("text").alias("text"))
            counts = texts.mapInArrow(
                partial(_count_words, vocabulary_file=vocabulary_file),
                "word binary, count long",
            )
            return _most_frequent_words(counts, lexicon_words)

        return cls._with_lexicon(docs.sparkSession, path, select_frequent_words)

    @classmethod
    def _with_lexicon(
        cls, spark: SparkSession, path: str | None, select_words: Callable[[str], Words]
    ) -> Self:
        configure_workers(spark)
        config_json = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        vocabulary = Vocabulary(config_json)
        vocabulary_file = _distribute_file(spark, "vocabulary", config_json)
        lexicon = vocabulary.lexicon(select_words(vocabulary_file))
        special_ids = {
            token.decode(): token_id
            for token, token_id in vocabulary.special_ids.items()
        }
        return cls(
            spark,
            special_ids,
            vocabulary_file,
            _distribute_file(spark, "lexicon", lexicon.to_bytes()),
        )

    def encode(self, text: Column | str) -> Column:
        encode_batch = partial(
            _encode,
            vocabulary_file=self.vocabulary_file,
            lexicon_file=self.lexicon_file,
        )
        encode_udf = make_batch_udf(
            self.spark, encode_batch, "array<int>", slice_size=5 * 2**20
        )
        # Mark as non-deterministic so the optimizer doesn't re-encode for each Python UDF that consumes the IDs.
        return encode_udf.asNondeterministic()(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, skipping null and unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        return make_batch_udf(
            self.spark, partial(_decode, vocabulary_file=self.vocabulary_file), "string"
        )(ids)


class Vocabulary:
    """Byte-level BPE tokens and merge rules, parsed from the JSON format of the tokenizers library."""

    def __init__(self, config_json: bytes):
        config = json.loads(config_json)
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        unprintable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(b): b for b in PRINTABLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(unprintable)
        }
        self.special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        rules = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self.merger = BpeMerger(
            [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)], rules
        )
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in ids.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self.special_ids.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize the texts, returning a flat array of words and each text's offset into that array."""
        data, text_offsets = arrays.to_byte_buffer(texts)
        offsets = word_offsets(data, text_offsets, self.special_ids)
        return arrays.binary_array(data, offsets), np.searchsorted(
            offsets, text_offsets
        )

    def lexicon(self, words: Words) -> Transducer:
        """Compile a transducer that maps the given words and the special tokens to their token IDs."""
        ids, sizes = self.merger.merge(*arrays.to_byte_buffer(words))
        word_ids = (
            tuple(ids[start:end].tolist())
            for start, end in pairwise(arrays.lengths_to_offsets(sizes).tolist())
        )
        special_entries = {
            token: (token_id,) for token, token_id in self.special_ids.items()
        }
        return Transducer.compile(
            (dict(zip(words.to_pylist(), word_ids)) | special_entries).items()
        )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space or word markers."
        )


def _most_frequent_words(counts: DataFrame, limit: int) -> Words:
    """Return up to ``limit`` of the most frequent words, excluding those that occur only once.

    A histogram determines the frequency cutoff, so the final single-task sort gets only slightly more rows than needed.
    """
    bucket = F.floor(32 * F.log2("count"))
    repeated_words = materialize_as_parquet(
        counts.groupBy("word").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    histogram = sorted(repeated_words.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (
            bucket_id
            for (bucket_id, _), n_words in zip(histogram, cumulative_counts)
            if n_words >= limit
        ),
        0,
    )
    return (
        repeated_words.filter(bucket >= cutoff)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()["word"]
    )


def _distribute_file(spark: SparkSession, purpose: str, content: bytes) -> str:
    """Write a file to shared storage, distribute it to all current and future executors, and return its name."""
    path = write_shared_file(spark, purpose, ".bin", content)
    spark.sparkContext.addFile(path)
    return PurePosixPath(path).name


@lru_cache(maxsize=1)
def _load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary(Path(SparkFiles.get(name)).read_bytes())


def _count_words(
    batches: Iterable[pa.RecordBatch], vocabulary_file: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = (
            _load_vocabulary(vocabulary_file)
            .split(batch["text"])[0]
            .value_counts()
            .flatten()
        )
        word_counts = pa.record_batch({"word": words, "count": counts})
        yield word_counts.filter(
            pc.less_equal(pc.binary_length(words), LEXICON_WORD_BYTES)
        )


def _encode(texts: pa.Array, vocabulary_file: str, lexicon_file: str) -> pa.Array:
    vocabulary = _load_vocabulary(vocabulary_file)
    lexicon = Transducer.mapped(SparkFiles.get(lexicon_file))
    words, text_offsets = vocabulary.split(texts)
    words = words.dictionary_encode()
    lexicon_ids, sizes = lexicon.lookup(*arrays.to_byte_buffer(words.dictionary))
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    misses = np.flatnonzero(sizes == 0)
    merged_ids, sizes[misses] = vocabulary.merger.merge(
        *arrays.to_byte_buffer(words.dictionary.take(misses))
    )
    starts[misses] = len(lexicon_ids) + arrays.lengths_to_offsets(sizes[misses])[:-1]
    ids = np.concatenate([lexicon_ids.astype(np.int32), merged_ids])
    indices = words.indices.to_numpy()
    return arrays.list_array(
        arrays.gather_slices(ids, starts[indices], sizes[indices]),
        arrays.lengths_to_offsets(sizes[indices])[text_offsets],
    )


def _decode(lists: pa.Array, vocabulary_file: str) -> pa.Array:
    token_bytes = _load_vocabulary(vocabulary_file).spellings
    ids = pc.fill_null(pc.list_flatten(lists), -1).to_numpy()
    data, offsets = arrays.to_byte_buffer(
        token_bytes.take(np.minimum(ids.astype(np.uint64), len(token_bytes) - 1))
    )
    texts = arrays.binary_array(
        data, offsets[arrays.lengths_to_offsets(arrays.list_lengths(lists))]
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
