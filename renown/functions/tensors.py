"""Array column expressions for neural network inputs and outputs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    array_size,
    concat,
    exp,
    forall,
    get,
    greatest,
    isnan,
    lit,
    log1p,
    size,
    transform,
    when,
)

PAD_ID = 0


def pad_token_ids(token_ids: Column, length: Column | int) -> Column:
    """Right-pad token ids to ``length``."""
    padding = array_repeat(lit(PAD_ID).cast("bigint"), length - size(token_ids))
    return concat(token_ids.cast("array<bigint>"), padding)


def attention_mask(token_ids: Column) -> Column:
    """Build an attention mask with 1.0 for real tokens and 0.0 for padding or null ids."""
    return transform(
        token_ids, lambda token: when(token != PAD_ID, 1).otherwise(0).cast("float")
    )


def count_non_padding_tokens(token_ids: Column) -> Column:
    """Count the token ids that are not padding."""
    return array_size(F.filter(token_ids, lambda token: token != PAD_ID))


def argmax(logits: Column) -> Column:
    """Return the zero-based index of the first maximum, or null if any logit is missing or NaN."""
    all_valid = forall(logits, lambda logit: logit.isNotNull() & ~isnan(logit))
    index = array_position(logits, array_max(logits)) - 1
    return when((size(logits) > 0) & all_valid, index.cast("int"))


def logit_margin(logits: Column) -> Column:
    """Return positive minus negative logit, or null unless there are exactly two finite logits."""
    margin = get(logits, 1).cast("double") - get(logits, 0).cast("double")
    return when((size(logits) == 2) & (F.abs(margin) < math.inf), margin)


def cross_entropy(margin: Column, label: Column) -> Column:
    """Compute numerically stable binary cross-entropy loss from the logit margin."""
    error_margin = when(label == 1, -margin).otherwise(margin)
    return greatest(error_margin, lit(0.0)) + log1p(exp(-F.abs(error_margin)))
