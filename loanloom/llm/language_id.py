"""Compression-based language identification.

Each language is modelled by a zstandard raw-content dictionary of its most frequent words. A
document is compressed with every dictionary, and the language with the smallest output is
predicted. A small margin over the runner-up indicates an unknown language, mixed text or noise, so
the prediction is rejected. Texts are first normalized to lowercase words, since case and
punctuation carry little information about the language.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.buffers import iter_row_slices
from loanloom.llm.words import split_terms

UNDETERMINED = "und"

SAMPLE_DOCUMENTS = 1000
EXCERPT_CHARACTERS = 1000
DICTIONARY_WORDS = 20_000
MAX_LANGUAGES = 256
MIN_MARGIN = 0.01

# Compress in chunks; otherwise a long text would quickly act as its own dictionary.
_CHUNK_BYTES = 2048
# Appended to every chunk so that even very short texts are compressed rather than stored raw.
_PADDING = bytes(64)
_COMPRESSION_LEVEL = 5
_PHRASE_WORDS = 12
_PREDICTION_SCHEMA = "lang_pred string, score double, accepted boolean"


def fit_dictionaries(
    labelled_docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    excerpt_characters: int = EXCERPT_CHARACTERS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Fit a dictionary per `lang` on centred excerpts of up to `sample_documents` distinct texts.

    Sampling uses a hash of the text, so it is unaffected by duplicates and row order. Rows with a
    null `lang` or no letters in `text` are ignored. Raises `ValueError` if there are more than
    `max_languages` labels; together with the other two limits, this bounds the model size.
    Languages are ordered by approximate distinct text count, descending.
    """
    start = (
        F.greatest((F.length("text") - excerpt_characters) / 2, F.lit(0)).cast("int")
        + 1
    )
    excerpts = labelled_docs.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw"),
        F.substring("text", start, excerpt_characters).alias("excerpt"),
    )
    text_counts = excerpts.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    text_counts = text_counts.orderBy(F.desc("texts"), "lang").take(max_languages + 1)
    if len(text_counts) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} different values of lang"
        )
    if not text_counts:
        return {}

    languages, counts = zip(*text_counts)
    thresholds = [(2 * sample_documents + 100) / count * 2.0**63 for count in counts]
    hash_threshold = F.map_from_arrays(F.lit(list(languages)), F.lit(thresholds))[
        F.col("lang")
    ]
    sample = (
        excerpts.filter(F.col("draw") <= hash_threshold)
        .distinct()
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("turn") <= sample_documents)
    )
    samples = {lang: [] for lang in languages}
    for batch in sample.toArrow().to_batches():
        for lang, excerpt in zip(
            batch["lang"].to_pylist(), _normalize_texts(batch["excerpt"])
        ):
            samples[lang].append(excerpt)
    return _build_word_lists(samples)


def predict_language(
    text: Column, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> Column:
    """Predict the language of the full text as a struct of `lang_pred`, `score` and `accepted`.

    `score` is the margin: the fraction of bytes the best language saves over the runner-up, or over
    no dictionary if there is only one language. The prediction is `accepted` if the score is at
    least `min_margin`. Ties resolve to the earlier entry in `dictionaries`, with score 0. If the
    text is null or has no letters, or `dictionaries` is empty, the result is `und` with score 0 and
    is not accepted.
    """
    languages = list(dictionaries)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_make_compressor(dictionaries[lang]) for lang in languages]
        if len(languages) == 1:
            compressors.append(_make_compressor(b""))
        letter_pattern = regex.compile(r"\p{L}")

        def predict(text: str | None, normalized_text: bytes) -> dict:
            if not (languages and text and letter_pattern.search(text)):
                return {"lang_pred": UNDETERMINED, "score": 0.0, "accepted": False}
            sizes = _compressed_sizes(normalized_text or text.encode(), compressors)
            best_index = int(np.argmin(sizes[: len(languages)]))
            score = max(0.0, 1 - sizes.pop(best_index) / min(sizes))
            return {
                "lang_pred": languages[best_index],
                "score": score,
                "accepted": score >= min_margin,
            }

        for texts in batches:
            yield pa.array(
                list(
                    map(
                        predict,
                        (text.as_py() for text in texts),
                        _normalize_texts(texts),
                    )
                )
            )

    return classify(text)


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields per row, even for null or duplicate ids."""
    prediction = predict_language(F.col("text"), dictionaries, min_margin)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _build_word_lists(samples: Mapping[str, list[bytes]]) -> dict[str, bytes]:
    """List each language's top words, most frequent last, where back-references are cheapest.

    Raw text would make a worse dictionary: any boilerplate in it would determine the prediction for
    every document containing that boilerplate. Phrases whose words are far more frequent in other
    languages are treated as quotations and excluded.
    """
    max_freqs = Counter()
    for excerpts in samples.values():
        max_freqs |= _compute_word_frequencies(_split_phrases(excerpts))

    def build_word_list(phrases: list[set[bytes]]) -> bytes:
        freqs = _compute_word_frequencies(phrases)
        native_phrases = (
            p for p in phrases if sum(2 * freqs[w] - max_freqs[w] for w in p) >= 0
        )
        ranked = sorted(
            (freq, word)
            for word, freq in _compute_word_frequencies(native_phrases).items()
        )
        return b" %b " % b" ".join(word for _, word in ranked[-DICTIONARY_WORDS:])

    return {
        lang: build_word_list(_split_phrases(excerpts))
        for lang, excerpts in samples.items()
    }


def _split_phrases(excerpts: list[bytes]) -> list[set[bytes]]:
    return [
        set(words[start : start + _PHRASE_WORDS])
        for words in map(bytes.split, excerpts)
        for start in range(0, len(words), _PHRASE_WORDS)
    ]


def _compute_word_frequencies(phrases: Iterable[set[bytes]]) -> Counter:
    """Return word frequencies per billion, as integers so that sums are order-independent."""
    counts = Counter(word for phrase in phrases for word in phrase)
    total = counts.total()
    return Counter({word: 10**9 * count // total for word, count in counts.items()})


def _normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    for row_slice in iter_row_slices(texts):
        words = split_terms(texts[row_slice])
        yield from words.phrases(words.firsts[:-1], words.firsts[1:])


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that omits optional frame headers, which dilute short texts' margins."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        min_match=4,
        window_log=20,
        hash_log=18,
        chain_log=18,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    data: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    starts = range(0, len(data), _CHUNK_BYTES)
    chunks = [
        b" %b %b" % (data[start : start + _CHUNK_BYTES], _PADDING) for start in starts
    ]
    return [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]
