"""Language identification by comparing compressed sizes under per-language dictionaries."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkmart.llm.buffers import block_udf, decode_utf8
from chalkmart.llm.expressions import TEXT, unique_column_name, with_expressions
from chalkmart.llm.sampling import hash_sample, sample_passage
from chalkmart.llm.workers import broadcast_model

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_PASSAGE_LENGTH = 1024
# Compress in independent chunks, or a long text would match itself more than the dictionary.
_CHUNK_BYTES = 2048
# Zstandard stores input uncompressed unless compression saves enough. This padding guarantees that
# it does, so even a few words compress to different sizes under different dictionaries.
_PADDING = bytes(32)
_LETTER = regex.compile(r"\p{L}")
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


class LanguageDictionaries:
    """One Zstandard raw-content dictionary for each language."""

    def __init__(self, contents: Mapping[str, bytes]):
        self.contents = dict(contents)

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_size: int = 1024,
        dictionary_bytes: int = 2**17,
        max_languages: int = 256,
    ) -> "LanguageDictionaries":
        """Fit dictionaries on rows with a non-null `lang` and at least one letter in `text`.

        Samples up to `sample_size` distinct passages of 1,024 characters per language, across all
        of its rows. Raises ValueError if there are more than `max_languages` labels.
        """
        passages_df = labelled_df.filter(
            r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
        ).selectExpr("lang", f"{sample_passage('text', _PASSAGE_LENGTH)} AS passage")
        sample_df = hash_sample(passages_df, "passage", sample_size, by=("lang",))
        samples = defaultdict(list)
        for language, _, passage in sorted(
            sample_df.take(max_languages * sample_size + 1)
        ):
            samples[language].append(passage)
        if len(samples) > max_languages:
            raise ValueError(f"the column lang has more than {max_languages} values")
        return cls(
            {
                lang: _build_word_list(texts)[-dictionary_bytes:]
                for lang, texts in samples.items()
            }
        )

    def guess(self, text: str) -> tuple[str, float]:
        """Return the best-compressing language and its relative margin over the runner-up.

        Ties are broken alphabetically. With only one language, the margin is measured against
        compression without a dictionary.
        """
        if not self.contents or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        normalized = _fold(text)
        starts = range(0, len(normalized), _CHUNK_BYTES)
        chunks = [
            normalized[start : start + _CHUNK_BYTES] + _PADDING for start in starts
        ]

        def get_compressed_size(language: str | None) -> int:
            return sum(map(len, map(self._compressors[language].compress, chunks)))

        (best_size, best_lang), *others = sorted(
            (get_compressed_size(lang), lang) for lang in self.contents
        )
        runner_up_size = others[0][0] if others else get_compressed_size(None)
        return best_lang, max(1 - best_size / runner_up_size, 0.0)

    @cached_property
    def _compressors(self) -> dict[str | None, zstandard.ZstdCompressor]:
        # Level 5 is the fastest that searches a dictionary thoroughly enough to match single words.
        params = zstandard.ZstdCompressionParameters.from_level(
            5,
            source_size=_CHUNK_BYTES,
            dict_size=max(map(len, self.contents.values())),
            min_match=4,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        compressors = {None: zstandard.ZstdCompressor(compression_params=params)}
        for language, content in self.contents.items():
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors[language] = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
        return compressors


def identify_languages(
    documents: DataFrame,
    dictionaries: LanguageDictionaries,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add `lang_pred`, `score` (its margin, 0 to 1) and `rejected`, based only on the full `text`.

    Predictions with a margin below `min_margin`, including ties, are rejected. Text that is null or
    contains no letters is labelled `und`, scores 0 and is rejected, as is all text if the model has
    no languages. Null ids and duplicate rows do not affect predictions. Existing columns with these
    names are replaced. Empty input returns an empty DataFrame.
    """
    prediction_col = unique_column_name(documents, "guess")
    return with_expressions(
        documents.withColumn(
            prediction_col, _predict_language(documents, dictionaries)
        ),
        lang_pred=f"{prediction_col}.lang_pred",
        score=f"{prediction_col}.score",
        rejected=_is_rejected(prediction_col, min_margin),
    ).drop(prediction_col)


def drop_unidentified(
    documents: DataFrame,
    dictionaries: LanguageDictionaries,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, leaving all columns unchanged."""
    prediction_col = unique_column_name(documents, "guess")
    predictions_df = documents.withColumn(
        prediction_col, _predict_language(documents, dictionaries)
    )
    return predictions_df.filter(
        f"NOT {_is_rejected(prediction_col, min_margin)}"
    ).drop(prediction_col)


def _predict_language(
    documents: DataFrame, dictionaries: LanguageDictionaries
) -> Column:
    # Broadcast a fresh copy: the original may have cached compressors, which cannot be pickled.
    model_bc = broadcast_model(
        documents.sparkSession, LanguageDictionaries(dictionaries.contents)
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(model_bc.value.guess, decode_utf8(texts))), _PREDICTION_TYPE
        )

    return block_udf(predict_batch, "lang_pred string, score double")(F.expr(TEXT))


def _is_rejected(prediction_col: str, min_margin: float) -> str:
    return f"({prediction_col}.lang_pred = '{UNDETERMINED}' OR {prediction_col}.score < {min_margin})"


def _fold(text: str) -> bytes:
    """Lowercase and encode text, prepending a space so the first word matches like any other."""
    return f" {text.lower()}".encode()


def _build_word_list(passages: Iterable[str]) -> bytes:
    """Join the distinct words in ascending order of document frequency.

    The most common words go last, where back-references are cheapest. Unlike raw text, a word list
    contains no boilerplate that could cause false matches with text in other languages.
    """
    doc_freq = Counter(
        word for text in passages for word in dict.fromkeys(_fold(text).split())
    )
    return b" ".join(
        [b"", *(word for word, _ in reversed(doc_freq.most_common())), b""]
    )
