"""Count tokens with a published vocabulary during the scan, without a shuffle."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

# Pre-tokenization pattern for the byte-level BPE vocabularies in rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Above this length, a single run can overflow the backtracking stack of the pattern's lookahead.
LONG_TEXT_THRESHOLD = 100_000
_LOOK_AHEAD = r"|\s+(?!\S)"
# The lookahead splits before the last character of a whitespace run. It does not treat U+001C to
# U+001F as whitespace.
_WHITESPACE = r"[^\S\x1c-\x1f]"
_BEFORE_LAST_WHITESPACE = re.compile(
    rf"(?<={_WHITESPACE})(?={_WHITESPACE}(?!{_WHITESPACE}|\Z))"
)


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Return ``(doc_id, source, lang, tokenizer, tokens)`` for each row.

    The file is a ``.tiktoken`` rank file, a ``tokenizers`` ``.json`` or a SentencePiece ``.model``.
    It is read on the driver and shipped with the tasks. ``tokenizer`` combines its name and content
    hash, so a modified vocabulary gets a new version. Special token strings are treated as ordinary
    text. Null and empty texts have zero tokens, and long texts are never truncated. Duplicate rows
    are counted separately, extra columns are ignored, and empty input produces empty output.
    """
    path = Path(vocabulary_file)
    if path.suffix not in _TOKENIZER_LOADERS:
        raise ValueError(f"{path.name} is none of {', '.join(_TOKENIZER_LOADERS)}")
    load_tokenizer = _TOKENIZER_LOADERS[path.suffix]
    content = path.read_bytes()

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_text_tokens = load_tokenizer(content)
        for texts in batches:
            yield pa.array(
                [count_text_tokens(text.as_py() or "") for text in texts], pa.int64()
            )

    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(f"{path.stem}@{hashlib.sha256(content).hexdigest()[:8]}").alias(
            "tokenizer"
        ),
        arrow_udf(count_batch_tokens, "long")("text").alias("tokens"),
    )


def _load_tiktoken(content: bytes) -> Callable[[str], int]:
    import tiktoken

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    default_encoding, no_lookahead_encoding = (
        tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (SPLIT_PATTERN, SPLIT_PATTERN.replace(_LOOK_AHEAD, ""))
    )

    def count_text_tokens(text: str) -> int:
        if len(text) <= LONG_TEXT_THRESHOLD:
            return len(default_encoding.encode_ordinary(text))
        # Pre-split where the lookahead would, so the pattern yields the same pieces without it.
        return sum(
            len(no_lookahead_encoding.encode_ordinary(part))
            for part in _BEFORE_LAST_WHITESPACE.split(text)
        )

    return count_text_tokens


def _load_tokenizer_json(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


# Each library is imported lazily, only by the tasks that need it.
_TOKENIZER_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer_json,
    ".model": _load_sentencepiece,
}
