"""A common interface for pretrained Hugging Face (`.json`) and SentencePiece (`.model`) tokenizers.

They add no BOS, EOS or padding tokens and never truncate. Special tokens within a text follow each
library's default handling.
"""

import json
import os
from abc import ABC, abstractmethod
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers

from chalkmart.llm.buffers import decode_utf8
from chalkmart.llm.pretokens import splits_any_token

SPACE_SIGN = "\u2581"

# Protobuf fields appended to a serialized model override its existing values. These bytes encode
# `normalizer_spec { add_dummy_prefix: false }`.
_WITHOUT_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
# Split pattern of word-level tokenizers, which keep its matches and drop the whitespace between.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZATION_TABLE = bytes(range(256)).lower().replace(b"\n", b" ")
# UTF-8 lead bytes of the combining marks that can compose with A-Z.
_COMBINING_MARK_STARTS = (b"\xcc", b"\xcd")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class LibraryTokenizer(ABC):
    """A picklable wrapper around a library's tokenizer, loaded on the driver.

    A non-empty text is encoded as `prefix + text`. If `may_cut` is true, encoding its pre-tokens
    separately and concatenating the results gives the same ids; otherwise texts must not be split.
    """

    prefix: str
    may_cut: bool
    vocabulary_size: int

    @staticmethod
    def read(path: str) -> "LibraryTokenizer":
        """Load a tokenizer from a `.json` or `.model` file."""
        tokenizer_cls = JsonTokenizer if path.endswith(".json") else PieceTokenizer
        return tokenizer_cls(Path(path).read_bytes())

    def encode(self, pre_tokens: pa.Array) -> list[list[int]]:
        """Return the token ids of each pre-token. Invalid UTF-8 is decoded as U+FFFD."""
        return self._encode(decode_utf8(pre_tokens))

    def prefixed(self, text_expr: str) -> str:
        """Build a SQL expression that prepends `prefix` to non-empty text and maps null to ''."""
        return f"IF({text_expr} <> '', concat('{self.prefix}', {text_expr}), '')"

    def simplified(self, texts: pa.Array) -> pa.Array:
        """Normalize texts, where supported, to reduce distinct pre-tokens without changing ids."""
        return texts

    @abstractmethod
    def _encode(self, texts: list[str]) -> list[list[int]]: ...


class PieceTokenizer(LibraryTokenizer):
    """A SentencePiece model. Pre-splitting requires that normalization changes only spaces."""

    def __init__(self, model: bytes):
        original = sentencepiece.SentencePieceProcessor(model_proto=model)
        unprefixed = sentencepiece.SentencePieceProcessor(
            model_proto=model + _WITHOUT_DUMMY_PREFIX
        )
        ids = range(original.get_piece_size())
        probe = "  A\t\ufb01\uff0e\n\u200b  e\u0301\xa0 "
        self.may_cut = (
            unprefixed.normalize(probe) == probe.replace(" ", SPACE_SIGN)
            # Without byte fallback, unknown characters on both sides of a split would be one token.
            and any(map(original.is_byte, ids))
            and not splits_any_token(
                [original.id_to_piece(i).replace(SPACE_SIGN, " ") for i in ids]
            )
        )
        self.prefix = " " if self.may_cut and original.normalize("a") != "a" else ""
        self.vocabulary_size = len(ids)
        self._processor = unprefixed if self.may_cut else original

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)


class JsonTokenizer(LibraryTokenizer):
    """A Hugging Face tokenizer. Pre-splitting requires it to split at every pre-token boundary."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        self.prefix = ""
        self.may_cut = supports_pre_splitting(config)
        steps = {
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        }
        self._folds = self.may_cut and steps >= {"Lowercase", "Replace"}
        added_tokens = (
            token["content"].encode().translate(_NORMALIZATION_TABLE)
            for token in config["added_tokens"]
        )
        self._unfoldable = (*_COMBINING_MARK_STARTS, *added_tokens)
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def simplified(self, texts: pa.Array) -> pa.Array:
        if not self._folds:
            return texts
        return pa.array(
            map(self._fold, texts.cast(pa.binary()).to_pylist()), pa.binary()
        )

    def _fold(self, text: bytes) -> bytes:
        """Lowercase A-Z and replace newlines with spaces, as the tokenizer's normalizer would.

        The tokenizer matches added tokens and composes accents before those steps, so a text that
        contains either is returned unchanged.
        """
        normalized = text.translate(_NORMALIZATION_TABLE)
        return (
            text
            if any(marker in normalized for marker in self._unfoldable)
            else normalized
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def supports_pre_splitting(config: dict) -> bool:
    """Check whether a Hugging Face tokenizer config is known to encode pre-tokens independently."""
    added_tokens = config["added_tokens"]
    return (
        _preserves_boundaries(config["normalizer"])
        and _splits_at_boundaries(config["pre_tokenizer"])
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not splits_any_token([token["content"] for token in added_tokens])
    )


def _preserves_boundaries(normalizer: dict | None) -> bool:
    match normalizer:
        case None | {"type": "NFC" | "Lowercase"}:
            return True
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return True
        case {"type": "Sequence", "normalizers": steps}:
            return all(map(_preserves_boundaries, steps))
    return False


def _splits_at_boundaries(pre_tokenizer: dict | None) -> bool:
    match pre_tokenizer:
        case {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}:
            return True
        case {
            "type": "Split",
            "pattern": {"Regex": regex},
            "behavior": "Removed",
            "invert": True,
        }:
            return regex == _WORD_PATTERN
        case {"type": "Sequence", "pretokenizers": [first, *rest]}:
            return _splits_at_boundaries(first) and all(
                step["type"] == "ByteLevel" for step in rest
            )
    return False
