"""Encoding texts into subword pieces, and decoding them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cropflow.llm.chunks import piece_codec
from cropflow.llm.tables import with_text_columns


def with_pieces(df: DataFrame, model_path: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``piece_ids`` and ``decoded``, the text that the model makes of these ids.

    The ids equal those of the sentencepiece library for the whole text,
    without begin and end ids. Null and empty texts have no ids and decode to ''.
    """

    def start():
        codec = piece_codec(model_path)

        def compute(texts):
            ids = [codec.encode(t) for t in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32))
            return {"piece_ids": pa.ListArray.from_arrays(pa.array(offsets), values), "decoded": [codec.decode(i) for i in ids]}

        return compute

    return with_text_columns(df, text_col, start, "piece_ids array<int>, decoded string", keep)
