"""Document tokenization with a `tokenizers` vocabulary file.

Each document's token ids are packed into one binary value of little-endian unsigned 32-bit integers,
which Spark transfers far more cheaply than an array. Decode it with `numpy.frombuffer(ids, "<u4")`.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from loanloom.llm import buffers

Batches = Iterator[pa.RecordBatch]

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 4 << 20
_REMEMBERED_BYTES = 32 << 20
_TEXTS_PER_CALL = 1024

_IS_LETTER = buffers.build_byte_mask(
    [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
)
_IS_PUNCTUATION = buffers.build_byte_mask(b".,;:!?")
# UTF-8 leading bytes of characters that cannot be whitespace.
_IS_VISIBLE = buffers.build_byte_mask(
    {*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}
)
# Covers each kind of word boundary in several contexts.
_PROBE_TEXT = "It's one of the  Words, e.g. here:\n\n Été.\nNo. 12 345 \nand\n\n\t...so on!\n(it is) "


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of the file `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if directory is None:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return Path(directory, name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    Special token strings are encoded as ordinary text, so documents cannot inject control tokens.
    """

    definition: str
    end_id: int

    @classmethod
    def load(cls, path: str | Path, end_id: int) -> "Vocabulary":
        """Load a tokenizer JSON file; it does not need to be present on executors."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        """Return the largest token id that an encoded document can contain."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def batch_encoder(self, spark: SparkSession) -> Callable[[Batches], Batches]:
        """Return a `mapInArrow` function that maps `doc_id` and `text` to `doc_id` and `ids`.

        Workers retain broadcast values between tasks, so the encoder stored in the broadcast,
        including its word cache, is reused by all of a worker's tasks in a stage.
        """
        broadcast_state = spark.sparkContext.broadcast({"definition": self.definition})
        end_id_bytes = np.array(self.end_id, ID_TYPE).tobytes()

        def encode_batches(batches: Batches) -> Batches:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = _CachingEncoder(
                    broadcast_state.value["definition"]
                )
            for batch in buffers.split_batches(batches, _BATCH_BYTES):
                ids = broadcast_state.value["encoder"].encode(batch["text"])
                ids = pc.binary_join_element_wise(ids, end_id_bytes, b"")
                yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

        return encode_batches


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and token `ids` for every row. A null or empty text yields only `end_id`."""
    encode = vocabulary.batch_encoder(docs.sparkSession)
    return docs.selectExpr("bigint(doc_id)", "text").mapInArrow(
        encode, "doc_id bigint, ids binary"
    )


class _CachingEncoder:
    """Caches token ids per distinct word when the tokenizer encodes words independently.

    This holds for tokenizers that pre-tokenize on the usual pattern of letters, digits and symbols.
    If per-word and whole-text encoding of the probe text differ, it falls back to whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core, and each extra thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self.is_wordwise = self._by_word(probe) == self._whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        return self._by_word(texts) if self.is_wordwise else self._whole(texts)

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())

    def _whole(self, texts: pa.Array) -> pa.Array:
        strings = (
            texts.cast(pa.string())
            .fill_null("")
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded_chunks = [pa.array([], pa.binary())]
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            chunk = strings[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            offsets = buffers.lengths_to_offsets(
                np.fromiter(map(len, ids), np.int64, len(ids))
            )
            flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE, offsets[-1])
            encoded_chunks.append(buffers.to_binary_array(flat_ids, offsets))
        return pa.concat_arrays(encoded_chunks)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = buffers.flatten_bytes(texts)
        words, word_indices, row_offsets = buffers.split_and_dictionary_encode(
            data, offsets, _find_word_starts(data, offsets)
        )
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = buffers.lookup_indices(self._words, words)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._ids = pa.concat_arrays([self._ids, self._whole(words.take(cache_misses))])
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        return buffers.join_parts(self._ids, cache_indices[word_indices], row_offsets)


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the word boundaries in `data`.

    Boundaries fall before a word's leading space, on both sides of a newline that directly precedes
    a word, and before punctuation that follows a letter.
    """
    is_boundary = np.zeros(len(data), bool)
    candidates = np.flatnonzero(data[:-1] <= ord("?"))
    candidate_bytes = data[candidates]
    precedes_word = _IS_VISIBLE[data[candidates + 1]]
    is_line_break = (candidate_bytes == ord("\n")) & precedes_word
    is_trailing_punct = (
        _IS_PUNCTUATION[candidate_bytes] & _IS_LETTER[data[candidates - 1]]
    )
    is_boundary[candidates] = (
        (candidate_bytes == ord(" ")) & precedes_word
        | is_line_break
        | is_trailing_punct
    )
    is_boundary[candidates[is_line_break] + 1] = True
    # Never split at a text's last byte, because its lookahead byte belongs to the next text.
    is_boundary[offsets[offsets > 0] - 1] = False
    return is_boundary
