"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library.

A byte-level tokenizer splits text before it looks for tokens, and it always
splits where white space follows other characters and where a word ends. The ids of
a text are thus the ids of its pieces in order, and each task encodes a piece once
and then looks it up. This is several times faster than
encoding whole texts, with the same ids. Other tokenizers get whole texts.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

END_ID = 2

CACHE_PIECES = 200_000
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017e"
_PIECE = re.compile(rf"[ \n\t\r]*(?:[{_LETTERS}0-9]++(?![^\x00-\x7f])|[^ \n\t\r]+)|[ \n\t\r]+")
_ONE_WORD = re.compile(rf" ?[{_LETTERS}]+")
_RARE_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")


def _byte_alphabet() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + i for i, b in enumerate(others)}


_ALPHABET = _byte_alphabet()


class Pieces(dict):
    """Ids of pieces as bytes; a piece that is looked up for the first time is encoded."""

    def __init__(self, tokenizer):
        self._tokenizer, self._model = tokenizer, tokenizer.model
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        found = self._older.get(piece)
        if found is None:
            if _ONE_WORD.fullmatch(piece):
                # A single word needs no further splitting.
                tokens = self._model.tokenize(piece.encode().decode("latin-1").translate(_ALPHABET))
                found = array("I", [x.id for x in tokens]).tobytes()
            else:
                found = array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(self) >= CACHE_PIECES:
            # Pieces that are still in use move on to the new table; the others go with the old one.
            self._older = dict(self)
            self.clear()
        self[piece] = found
        return found


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids; one per Python worker.

    ``end_id`` is appended to every text. Ids are those that the tokenizer gives for the
    whole text, also where it holds the string of a special token.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        split = settings.get("pre_tokenizer") or {}
        self._by_piece = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not settings.get("normalizer")
        )
        # Texts with these strings are encoded as a whole.
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = re.compile("|".join([_RARE_SPACE.pattern, *added]))
        self._end = np.array([end_id], "<u4").tobytes()
        self._pieces = Pieces(self._tokenizer)

    def ids(self, text: str | None) -> bytes:
        """The ids of a text (null: empty) with the end id, as bytes."""
        text = text or ""
        if not self._by_piece or self._whole.search(text):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + self._end
        return b"".join(map(self._pieces.__getitem__, _PIECE.findall(text))) + self._end


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str, end_id: int) -> Encoder:
    """One encoder per Python worker, so that later tasks find its pieces known."""
    return Encoder(tokenizer_json, end_id)


def _id_lists(values: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]) // 4
    ids = pa.array(np.frombuffer(b"".join(values), "<i4"))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)


def token_ids(
    spark: SparkSession, text: Column, tokenizer_path: str, end_id: int = END_ID, as_list: bool = False
) -> Column:
    """The ids of a text column, as bytes (little-endian unsigned 32-bit) or as a list of integers.

    ``tokenizer_path`` is a file that Spark's driver can read; its content is sent
    to the tasks. A null text has only the end id.
    """
    content = spark.sparkContext.broadcast(Path(tokenizer_path).read_text())

    @F.arrow_udf("array<int>" if as_list else "binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(content.value, end_id)
        for texts in batches:
            found = [encoder.ids(t.as_py()) for t in texts]
            yield _id_lists(found) if as_list else pa.array(found, pa.binary())

    return encode(text)
