"""A naive Bayes classifier over token ids that predicts domain probabilities for each document."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import with_struct_fields
from wakeline.llm.tasks import (
    iter_text_chunks,
    map_texts,
    ship_library,
    to_struct_array,
)
from wakeline.llm.tokens import (
    ENCODING_CHUNK_BYTES,
    default_tokenizer_path,
    task_encoder,
)

SMOOTHING = 0.1
# Tokens are highly correlated, so cap a text's total evidence at the weight of this many tokens.
EVIDENCE_TOKENS = 8


@dataclass(frozen=True)
class DomainModel:
    """A model with weights ``log_odds[token id, domain]``; unseen tokens have all-zero rows."""

    domains: tuple[str, ...]
    log_odds: np.ndarray
    tokenizer: str

    def posteriors(self, token_ids: np.ndarray) -> np.ndarray:
        logits = np.ones(len(token_ids)) @ self.log_odds.take(
            token_ids, axis=0, mode="clip"
        )
        logits *= EVIDENCE_TOKENS / max(len(token_ids), EVIDENCE_TOKENS)
        odds = np.exp(logits - logits.max(initial=-np.inf))
        return odds / odds.sum()


def train_domain_model(
    training_df: DataFrame, domains: Sequence[str], tokenizer: str | None = None
) -> DomainModel:
    """Train a model from the token counts of all ``(text, domain)`` rows in the given domains.

    Domains with no training tokens are omitted from the model. At most one count per domain and
    vocabulary token is collected to the driver.
    """
    ship_library(training_df.sparkSession)
    tokenizer_path = tokenizer or default_tokenizer_path()

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for domain in batch["domain"].unique():
                texts = batch["text"].filter(pc.equal(batch["domain"], domain))
                for chunk in iter_text_chunks(texts, ENCODING_CHUNK_BYTES):
                    counts = np.bincount(task_encoder(tokenizer_path)(chunk)[0])
                    token_ids = np.flatnonzero(counts)
                    labels = pa.repeat(domain, len(token_ids))
                    yield pa.record_batch(
                        {
                            "domain": labels,
                            "token": token_ids,
                            "count": counts[token_ids],
                        }
                    )

    token_counts = (
        training_df.select(F.col("domain").cast("string"), F.col("text").cast("string"))
        .where(F.col("domain").isin(list(domains)))
        .mapInArrow(count_tokens, "domain string, token bigint, count bigint")
        .groupBy("domain", "token")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    observed_domains, columns = np.unique(
        token_counts["domain"].to_numpy(), return_inverse=True
    )
    tokens, rows = np.unique(token_counts["token"].to_numpy(), return_inverse=True)
    counts = np.full((len(tokens), len(observed_domains)), SMOOTHING)
    counts[rows, columns] += token_counts["count"].to_numpy()
    log_odds = np.zeros((tokens.max(initial=0) + 2, len(observed_domains)))
    log_odds[tokens] = np.log(counts / counts.sum(axis=0))
    return DomainModel(tuple(observed_domains), log_odds, tokenizer_path)


def predict_domains(docs_df: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``n_tokens`` and ``posteriors`` (in ``model.domains`` order) for each ``text``.

    The count includes an end-of-document token. Texts that are null, empty or contain only unseen
    tokens get a uniform distribution. Existing columns with the output names are overwritten.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        token_ids, offsets = task_encoder(broadcast_model.value.tokenizer)(texts)
        probs = [
            broadcast_model.value.posteriors(token_ids[start:end])
            for start, end in pairwise(offsets)
        ]
        posteriors = pa.array(probs, pa.list_(pa.float64()))
        return to_struct_array(n_tokens=np.diff(offsets) + 1, posteriors=posteriors)

    result_type = "struct<n_tokens: bigint, posteriors: array<double>>"
    prediction = map_texts(F.col("text"), predict, result_type, ENCODING_CHUNK_BYTES)
    return with_struct_fields(docs_df, prediction, "n_tokens", "posteriors")
