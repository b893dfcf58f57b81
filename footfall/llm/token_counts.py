"""Compute exact token counts for a SentencePiece BPE model without producing the tokens."""

import os
import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor

from footfall.llm.arrays import counts_to_offsets, slice_texts, to_utf8_buffer
from footfall.llm.corpus import document_id, broadcast_with_worker_cache, sanitize_utf8
from footfall.llm.transducer import CHUNK_SYMBOLS, END_OF_TEXT, FIRST_LETTER, Transducer

CONTEXT_TOKENS = 4096
SLICE_BYTES = 2 << 20

_SPACE_MARK = "▁"
# Texts that detect normalisation, trimming, a missing byte fallback or a non-BPE algorithm.
_VALIDATION_TEXTS = (
    "  two  spaces ",
    "ﬁ ① Ａ é\t\r\n",
    "\U0001d11e\U00013000",
    "Unbelievably, 12345!",
)


class TokenCounter:
    """Counts the tokens of Arrow strings by running the vocabulary's transducer over them."""

    def __init__(self, scores: Mapping[str, float], leading_space: bool, **limits: int):
        self._transducer = Transducer(scores, **limits)
        self._lead = int(leading_space)
        utf8_lengths = np.digitize(
            np.arange(sys.maxunicode + 1), [0, 0x80, 0x800, 0x10000]
        )
        self._symbols = utf8_lengths.astype(np.uint16)
        self._symbols[[ord(piece) for piece in scores if len(piece) == 1]] = 1
        for symbol, letter in enumerate(self._transducer.letters, FIRST_LETTER):
            self._symbols[ord(letter)] = symbol
        self._symbols[ord(" ")] = self._symbols[ord(_SPACE_MARK)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        counts = np.empty(len(texts), dtype=np.int64)
        for row_slice in slice_texts(texts, SLICE_BYTES):
            chunks, offsets = self._chunks(texts[row_slice])
            counts[row_slice] = np.diff(
                np.append(0, self._transducer.emitted(chunks))[offsets]
            )
        return counts

    def _chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as fixed-size chunks of symbols, along with each text's chunk offsets.

        Every text is terminated by `END_OF_TEXT`.
        """
        code_points = np.frombuffer(
            to_utf8_buffer(texts)[0].decode().encode("utf-32-le"), "<u4"
        )
        symbols = self._symbols.take(code_points)
        lengths = pc.utf8_length(texts).to_numpy()
        offsets = counts_to_offsets((lengths + self._lead) // CHUNK_SYMBOLS + 1)
        padded = np.full(offsets[-1] * CHUNK_SYMBOLS, END_OF_TEXT, dtype=np.uint16)
        starts = offsets[:-1] * CHUNK_SYMBOLS
        padded[starts[lengths > 0]] = self._symbols[ord(" ")]
        for target, source, length in zip(
            starts + self._lead, counts_to_offsets(lengths), lengths
        ):
            padded[target : target + length] = symbols[source : source + length]
        return padded.reshape(-1, CHUNK_SYMBOLS), offsets


def read_vocabulary(model_file: str) -> tuple[dict[str, float], bool]:
    """Return a model's piece scores and whether it prepends a space to each text.

    The model must use byte-pair encoding with byte fallback and no normalisation. Raises
    `ValueError` if the transducer and SentencePiece counts differ on the validation texts.
    """
    model = SentencePieceProcessor(model_file=os.fspath(model_file))
    special_piece_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_piece_checks)
    }
    leading_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
    counts = TokenCounter(scores, leading_space, max_states=1000).count(
        pa.array(_VALIDATION_TEXTS)
    )
    if counts.tolist() != [len(model.encode(text)) for text in _VALIDATION_TEXTS]:
        raise ValueError(
            f"{model_file} is not plain byte-pair encoding with byte fallback"
        )
    return scores, leading_space


def count_tokens(
    documents: DataFrame, model_file: str, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and an `over_limit` flag for each row.

    Counts match the SentencePiece library, excluding BOS and EOS tokens, for texts of any length. A
    null or empty text has zero tokens, and a count equal to `limit` is not flagged. The model file
    is read on the driver; only its vocabulary is broadcast. No shuffle is needed, and an empty
    input produces an empty result.
    """
    get_counter = broadcast_with_worker_cache(
        documents.sparkSession, TokenCounter, *read_vocabulary(model_file)
    )

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter().count(texts))

    counts = documents.select(
        document_id(),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        count_tokens_udf(sanitize_utf8()).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
