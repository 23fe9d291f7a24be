"""Encode documents to BPE token ids and decode token ids back to text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.batches import group_start_mask, map_row_batches, map_text_batches
from keyloom.llm.bpe_vocabulary import Vocabulary, find_chunk_offsets
from keyloom.llm.corpus import select_keyed_texts
from keyloom.llm.texts import TextBatch

_SLICE_BYTES = 2**21

# Kinds of part in a long text: raw text, space-separated pieces, or a piece fragment continued in the next part.
_TEXT, _PIECES, _UNFINISHED = range(3)


class BytePairEncoding:
    """Byte-level BPE tokenizer loaded from ``path`` and broadcast, so executors need no access to the file.

    Texts of up to ``part_bytes`` are encoded without a shuffle. Longer texts are split into parts that are
    encoded in parallel. If a split falls inside a pre-tokenized piece, the fragments are combined by tree
    concatenation, as for any long piece (see ``bpe_merges``). Both paths produce the same tokens.
    """

    def __init__(
        self, spark: SparkSession, path: str | Path, part_bytes: int = 2**16
    ) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        Vocabulary(definition)
        self._part_bytes = part_bytes
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Return ``doc_id`` and ``ids`` for each row. With ``round_trip``, add ``decoded`` text in the same pass.

        Null or empty text yields no ids. Added tokens that appear in the text are encoded as those tokens.
        No truncation is applied. Duplicate rows and rows with a null id each produce an output row. Other
        columns are ignored, and empty input yields empty output.
        """
        texts = select_keyed_texts(docs)
        is_long = F.length("text") > self._part_bytes
        schema = "ids array<int>" + ", decoded binary" * round_trip
        short_df = map_text_batches(
            texts.where(~is_long),
            partial(self._encode, round_trip),
            schema,
            slice_bytes=_SLICE_BYTES,
        )
        parts_df = map_text_batches(
            texts.where(is_long), self._split, "number int, kind int, text binary"
        )
        keep_cols = ["doc", "number", "kind"]
        encoded_df = map_text_batches(
            parts_df.repartition("doc", "number"),
            self._encode_parts,
            "tokens binary",
            keep=keep_cols,
        )
        grouped_df = encoded_df.groupBy("doc").agg(
            F.array_sort(F.collect_set(F.struct("number", "kind", "tokens"))).alias(
                "parts"
            ),
            F.count_if(F.col("number") == 0).alias("copies"),
        )
        merged_df = map_row_batches(
            grouped_df,
            partial(self._join, round_trip),
            schema,
            keep=["doc", "copies"],
            slice_rows=8,
        )
        long_df = merged_df.withColumn(
            "copies", F.explode(F.sequence(F.lit(1), "copies"))
        ).drop("copies")
        return _with_decoded_text(
            short_df.union(long_df).select("doc.doc_id", *short_df.columns[1:])
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's ``ids`` and return ``doc_id`` and ``decoded``. Null and unknown token ids are skipped."""
        ids_df = encoded_df.select("doc_id", "ids")
        return _with_decoded_text(
            map_row_batches(
                ids_df, self._decode, "decoded binary", keep=["doc_id"], slice_rows=256
            )
        )

    @property
    def _vocabulary(self) -> Vocabulary:
        """The vocabulary, cached across tasks in the broadcast value so each worker builds and warms it once."""
        worker_cache = self._shared.value
        if "vocabulary" not in worker_cache:
            worker_cache["vocabulary"] = Vocabulary(worker_cache["definition"])
        return worker_cache["vocabulary"]

    def _encode(self, round_trip: bool, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return self._columns(
            self._vocabulary.encode(TextBatch.of(batch["text"])), round_trip
        )

    def _decode(self, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"decoded": self._vocabulary.decode(batch["ids"])}

    def _columns(self, packed_ids: TextBatch, round_trip: bool) -> dict[str, pa.Array]:
        ids = pa.ListArray.from_arrays(
            packed_ids.bounds // 4, np.frombuffer(packed_ids.data, np.int32)
        )
        return (
            {"ids": ids, "decoded": self._vocabulary.decode(ids)}
            if round_trip
            else {"ids": ids}
        )

    def _split(self, batch: pa.RecordBatch) -> dict[str, list]:
        texts = enumerate(batch["text"].to_pylist())
        parts = [
            (row_idx, part_idx, *part)
            for row_idx, text in texts
            for part_idx, part in enumerate(self._parts(text))
        ]
        return dict(zip(("row", "number", "kind", "text"), map(list, zip(*parts))))

    def _parts(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Split text at chunk boundaries into parts of about ``part_bytes``, and split oversized parts by piece."""
        part_bytes = self._part_bytes
        offsets = find_chunk_offsets(TextBatch(text, np.array([0, len(text)])))[:-1]
        for start, end in pairwise(
            [*offsets[group_start_mask(offsets // part_bytes)], len(text)]
        ):
            if end - start <= 2 * part_bytes:
                yield _TEXT, text[start:end]
                continue
            for is_long, pieces in groupby(
                self._vocabulary.pieces(text[start:end]) or [""],
                lambda p: len(p) > part_bytes,
            ):
                if not is_long:
                    yield _PIECES, " ".join(pieces).encode()
                    continue
                for piece in pieces:
                    for offset in range(0, len(piece), part_bytes):
                        kind = (
                            _UNFINISHED if offset + part_bytes < len(piece) else _PIECES
                        )
                        yield kind, piece[offset : offset + part_bytes].encode()

    def _encode_parts(self, batch: pa.RecordBatch) -> dict[str, list[bytes]]:
        vocabulary, tokens = self._vocabulary, []
        for kind, text in zip(batch["kind"].to_pylist(), batch["text"].to_pylist()):
            if kind == _TEXT:
                tokens.append(
                    vocabulary.encode(TextBatch(text, np.array([0, len(text)]))).data
                )
            else:
                tokens.append(
                    b"".join(
                        vocabulary.encode_pieces(
                            text.decode().split(), kind == _UNFINISHED
                        )
                    )
                )
        return {"tokens": tokens}

    def _join(self, round_trip: bool, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        packed_ids = [
            b"".join(self._joined_parts(parts)) for parts in batch["parts"].to_pylist()
        ]
        return self._columns(
            TextBatch.of(pa.array(packed_ids, pa.large_binary())), round_trip
        )

    def _joined_parts(self, parts: list[dict]) -> Iterator[bytes]:
        fragments = []
        for part in parts:
            fragments.append(np.frombuffer(part["tokens"], np.int32).tolist())
            if part["kind"] != _UNFINISHED:
                yield np.array(
                    self._vocabulary.merges.concatenate(fragments), np.int32
                ).tobytes()
                fragments = []


def _with_decoded_text(df: DataFrame) -> DataFrame:
    """Cast ``decoded``, if present, to a string. Incomplete UTF-8 sequences become replacement characters."""
    if "decoded" not in df.columns:
        return df
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))
