"""Token counts of whole documents for a SentencePiece model, without encoding the documents.

No piece of such a model crosses the start of a run of spaces, so a text splits there into
pre-tokens that encode independently.  Each distinct pre-token is encoded once; documents
then only look up and add the numbers of pieces of the pre-tokens they hold.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # how the model writes a space
_PRE_TOKEN = re.compile(r"\x20*[^\x20]+|\x20+\Z")
#: Distinct pre-tokens remembered by a Python worker; beyond that it starts afresh, with the same results.
REMEMBERED = 1 << 19


class PieceCounter(dict):
    """Number of pieces by pre-token, counted at the first look-up; a pre-token is written without its first space."""

    def __init__(self, model: bytes):
        super().__init__()
        self.encode = SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, pre_token: str) -> int:
        # Spaces at the end of a text are only kept by the model after something else.
        after = 0 if pre_token.strip(" ") else len(self.encode("a"))
        n = len(self.encode(f"a {pre_token}" if after else pre_token)) - after
        self[pre_token] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > REMEMBERED:
            self.clear()
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        if "" in words:
            words = [w[1:] for w in _PRE_TOKEN.findall(f" {text}")]
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def check_model(model: bytes) -> None:
    """Raise ``ValueError`` if texts do not split into independent pre-tokens under this model."""
    sp = SentencePieceProcessor(model_proto=model)
    crossing = any(re.search(f"[^{SPACE}]{SPACE}", sp.id_to_piece(i)) for i in range(sp.get_piece_size()))
    if crossing or sp.encode("a") + sp.encode(" b") != sp.encode("a  b"):
        raise ValueError("the model has pieces across words, or drops spaces")


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of each text under the SentencePiece model in ``model_file``; 0 for null.

    The file is read once here and sent to the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    check_model(model)

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        counter = piece_counter(model)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return count(text)
