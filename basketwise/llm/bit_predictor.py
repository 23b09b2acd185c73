"""Vectorized context mixing over events. An event is a byte and its preceding bytes, packed into one integer.

Each of a byte's eight bits is predicted from its bit prefix and from several contexts: the last 0, 1, 2, ... bytes.

* A *predictor* hashes its context into a shared table that counts the zeros and ones observed in that context.
* Three *mixers* each compute a weighted sum of the predictors' logits. A gate selects each mixer's weight set: by the
  bit prefix, by the previous byte, and by the counts of the two longest contexts, respectively.
* An *adaptive probability map* (APM) calibrates the mixers' mean with a learned curve.

Based on Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). All logits (log-odds)
are in favour of the observed bit, so the loss for a bit is ``log(1 + exp(-logit))``.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from basketwise.llm.words import GOLDEN_GAMMA, mix64

PRIOR_COUNT = np.float32(0.25)
N_LEVELS = 8
GATE_SIZES = (256, 256, N_LEVELS**2)
GATE_OFFSETS = np.cumsum([0, *GATE_SIZES[:-1]])
N_PREDICTIONS = len(GATE_SIZES) + 1
APM_KNOTS = 25
APM_MAX_LOGIT = (APM_KNOTS - 1) // 2

# Lookup tables by byte and bit position (most significant first): the bit, and its prefix with a leading 1.
_BYTES = np.arange(256)[:, None]
_SHIFTS = np.arange(7, -1, -1)
BITS = _BYTES >> _SHIFTS & 1
BIT_PREFIXES = (_BYTES | 256) >> (_SHIFTS + 1)
SIGNS = (2 * BITS - 1).astype(np.float32)
# A nibble's 15 states are contiguous in the table, so its four bits share one hash lookup.
NIBBLE_STATES = 16
NIBBLE_CELLS = (
    2 * np.hstack([BIT_PREFIXES[:, :4], BIT_PREFIXES[_BYTES[:, 0] % 16 * 16, :4]])
    + BITS
)


@dataclass(frozen=True)
class MixingSettings:
    """Hyperparameters of the context mixing model.

    orders: the predictors' context lengths in bytes, ascending, up to 7
    table_bits: the table grows with the corpus up to 2 ** table_bits 8-byte entries, and is broadcast to every task
    learning_rate: step size for training the mixers and the APM
    adaptation_rate, adaptation_bytes: step size and update interval of the per-document final mixer
    """

    orders: tuple[int, ...] = (0, 1, 2, 3, 4)
    table_bits: int = 24
    learning_rate: float = 0.05
    adaptation_rate: float = 0.0002
    adaptation_bytes: int = 256

    def __post_init__(self):
        if len(self.orders) < 2 or list(self.orders) != sorted(
            set(self.orders) & set(range(8))
        ):
            raise ValueError("give at least two ascending orders, up to 7")
        if not 8 <= self.table_bits <= 26:
            raise ValueError("the table must have between 2 ** 8 and 2 ** 26 entries")

    @property
    def n_counters(self) -> int:
        return 2 * (2**self.table_bits + NIBBLE_STATES)

    @property
    def n_weights(self) -> int:
        """Total number of mixer weights. Each weight set has one per predictor plus a bias."""
        return sum(GATE_SIZES) * (len(self.orders) + 1)


class BitPredictions(NamedTuple):
    """Mixer and APM logits (``opinions``) and the intermediate values that produced them, one row per bit."""

    opinions: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    knots: np.ndarray
    knot_shares: np.ndarray


def extract_events(data: np.ndarray, order: int) -> np.ndarray:
    """Return the event for each byte along the last axis. The first ``order`` bytes serve as context only."""
    n_events = data.shape[-1] - order
    events = data[..., :n_events].astype(np.uint64)
    for offset in range(1, order + 1):
        events <<= 8
        events |= data[..., offset : offset + n_events]
    return events


def counter_indices(events: np.ndarray, settings: MixingSettings) -> np.ndarray:
    """Return the observed bit's counter index for each order and bit. The opposite bit's is ``index ^ 1``."""
    orders = np.array(settings.orders, np.uint64)[:, None, None]
    masks = np.array(
        [256 ** (order + 1) - 256 for order in settings.orders], np.uint64
    )[:, None, None]
    # A context's low byte encodes the order and, when predicting the low nibble, the high nibble.
    nibble_tags = np.column_stack([np.zeros_like(events), events & 0xF0 | 1])
    contexts = events[:, None] & masks | nibble_tags | orders << 1
    base_indices = (
        mix64(contexts + GOLDEN_GAMMA) >> (64 - settings.table_bits) << 1
    ).view(np.int64)
    return np.repeat(
        base_indices.reshape(len(orders), -1), 4, axis=1
    ) + _lookup_per_bit(NIBBLE_CELLS, events)


def initial_parameters(settings: MixingSettings) -> np.ndarray:
    """Initialize the mixers to average the predictors, followed by an identity APM."""
    weights = np.tile(
        [*[1 / len(settings.orders)] * len(settings.orders), 0], sum(GATE_SIZES)
    )
    return np.concatenate([weights, np.zeros(256 * APM_KNOTS)], dtype=np.float32)


def predict_bits(
    events: np.ndarray,
    counters: np.ndarray,
    parameters: np.ndarray,
    settings: MixingSettings,
    *,
    counted: bool = False
) -> BitPredictions:
    """Predict every bit of the events, using leave-one-out counts if they are already ``counted`` in the table."""
    indices = counter_indices(events, settings)
    n_observed = counters.take(indices)
    n_opposite = counters.take(indices ^ 1)
    # Cap counts at those of the next shorter context; any excess comes from a hash collision.
    for i in range(1, len(indices)):
        np.minimum(n_observed[i], n_observed[i - 1], out=n_observed[i])
        np.minimum(n_opposite[i], n_opposite[i - 1], out=n_opposite[i])
    if counted:
        n_observed = np.maximum(n_observed - 1, 0)

    prefixes = _lookup_per_bit(BIT_PREFIXES, events)
    signs = _lookup_per_bit(SIGNS, events)
    inputs = np.column_stack(
        [*np.log((n_observed + PRIOR_COUNT) / (n_opposite + PRIOR_COUNT)), signs]
    )
    levels = np.minimum(
        np.ceil(np.log(1 + n_observed[-2:] + n_opposite[-2:])), N_LEVELS - 1
    ).astype(np.int64)
    previous_byte = np.repeat((events >> 8 & 0xFF).view(np.int64), 8)
    gates = (
        np.stack([prefixes, previous_byte, levels[0] * N_LEVELS + levels[1]])
        + GATE_OFFSETS[:, None]
    )
    weights = parameters[: settings.n_weights].reshape(sum(GATE_SIZES), -1)
    mixer_logits = np.einsum("gbi,bi->gb", weights.take(gates, axis=0), inputs)

    mean_logits = mixer_logits.mean(axis=0)
    position = np.clip(mean_logits * signs + APM_MAX_LOGIT, 0, APM_KNOTS - 1.001)
    lower_knot = np.floor(position)
    knots = settings.n_weights + prefixes * APM_KNOTS + lower_knot.astype(np.int64)
    fractions = position - lower_knot
    apm_logits = mean_logits + signs * (
        parameters.take(knots) * (1 - fractions)
        + parameters.take(knots + 1) * fractions
    )
    return BitPredictions(
        np.column_stack([*mixer_logits, apm_logits]), inputs, gates.T, knots, fractions
    )


def descent_direction(
    predictions: BitPredictions, sample_weights: np.ndarray, n_parameters: int
) -> np.ndarray:
    """Return the negative gradient of each mixer's and the APM's own log loss, weighted per event."""
    errors = (
        (1 - np.tanh(predictions.opinions / 2))
        / 2
        * np.repeat(sample_weights, 8)[:, None]
    )
    n_inputs = predictions.inputs.shape[1]
    indices = predictions.gates[:, :, None] * n_inputs + np.arange(n_inputs)
    direction = np.bincount(
        indices.ravel(),
        (errors[:, :-1, None] * predictions.inputs[:, None]).ravel(),
        n_parameters,
    )
    apm_errors = errors[:, -1] * predictions.inputs[:, -1]
    direction += np.bincount(
        predictions.knots, apm_errors * (1 - predictions.knot_shares), n_parameters
    )
    return direction + np.bincount(
        predictions.knots + 1, apm_errors * predictions.knot_shares, n_parameters
    )


def _lookup_per_bit(table: np.ndarray, events: np.ndarray) -> np.ndarray:
    return table.take((events & 0xFF).view(np.int64), axis=0).ravel()
