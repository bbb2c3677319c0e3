"""Binary codes from iterative quantisation (Gong and Lazebnik, 2011), split for multi-index hashing (Norouzi, 2012)."""

from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np

# The substring length is chosen so that a bucket holds about this many unrelated vectors.
_VECTORS_PER_BUCKET = 128
_MIN_SUBSTRING_BITS, _MAX_SUBSTRING_BITS = 6, 32
_MAX_TABLES = 256
_MAX_DIRECTIONS = 128
_ROTATION_ITERATIONS = 20
_CALIBRATION_PAIRS = 4000


@dataclass(frozen=True)
class Codes:
    """Maps unit vectors to one `bits`-bit substring per hash table. Candidates are within Hamming distance `radius`."""

    centre: np.ndarray
    projection: np.ndarray
    bits: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_vectors: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "Codes":
        """Fit binary codes on a `sample` of unit vectors, for an index of `num_vectors` vectors.

        Synthetic neighbours at exactly the cosine similarity `threshold` are generated for a holdout set. The table
        count and Hamming radius are calibrated to reach `recall` on those pairs. Recall is higher for closer pairs.
        """
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        # All hyperplanes pass through the centre, so a centre inside a dense cluster would split it across buckets.
        while np.quantile(np.linalg.norm(sample - centre, axis=1), 0.01) < min(
            np.sqrt(2 - 2 * threshold), 0.5
        ):
            centre = 0.9 * centre
        directions = np.linalg.eigh(
            (sample - centre).T @ (sample - centre)
        ).eigenvectors[:, -_MAX_DIRECTIONS:]
        # The rotation pushes its training points away from the hyperplanes, so calibrate on a holdout set.
        holdout_size = ceil(len(sample) / 4)
        reduced = (sample[holdout_size:] - centre) @ directions
        anchors = sample[rng.integers(holdout_size, size=_CALIBRATION_PAIRS)]
        neighbours = _generate_neighbours(anchors, sample, threshold, rng)

        def find_bit_flips(projection: np.ndarray) -> np.ndarray:
            return ((anchors - centre) @ projection > 0) != (
                (neighbours - centre) @ projection > 0
            )

        projection = directions @ learn_rotation(reduced, rng)
        agreement = 1 - find_bit_flips(projection).mean(axis=1)
        bits = min(
            max(
                round(log2(max(num_vectors / _VECTORS_PER_BUCKET, 1))),
                _MIN_SUBSTRING_BITS,
            ),
            _MAX_SUBSTRING_BITS,
        )
        # Allocate half of the false-negative budget to the hash tables and a tenth to the Hamming radius.
        while (
            num_tables := _estimate_num_tables(agreement**bits, (1 - recall) / 2)
        ) > _MAX_TABLES:
            bits -= 1
        while projection.shape[1] < num_tables * bits:
            projection = np.hstack(
                [projection, directions @ learn_rotation(reduced, rng)]
            )
        projection = projection[:, : num_tables * bits]
        return cls(
            centre,
            projection,
            bits,
            ceil(
                np.quantile(
                    find_bit_flips(projection).sum(axis=1), 1 - (1 - recall) / 10
                )
            ),
        )

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row per unit vector, holding its bucket id in each hash table."""
        num_tables = self.projection.shape[1] // self.bits if self.bits else 1
        signs = ((unit_vectors - self.centre) @ self.projection > 0).reshape(
            len(unit_vectors), num_tables, self.bits
        )
        return (signs @ (1 << np.arange(self.bits))).astype(np.uint32)

    def candidates(
        self, left: np.ndarray, right: np.ndarray, table_idx: int
    ) -> np.ndarray:
        """Return a mask of a bucket's code pairs that are within the radius and share no bucket before `table_idx`."""
        distance = np.zeros((len(left), len(right)), np.uint16)
        is_new = np.ones(distance.shape, bool)
        for idx in range(left.shape[1]):
            differing_bits = np.bitwise_count(left[:, idx, None] ^ right[:, idx])
            distance += differing_bits
            if idx < table_idx:
                is_new &= differing_bits > 0
        return is_new & (distance <= self.radius)


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that reduces quantisation error by alternating binarisation and orthogonal Procrustes steps."""
    rotation = np.linalg.qr(rng.standard_normal((centred.shape[1],) * 2)).Q
    for _ in range(_ROTATION_ITERATIONS):
        u, _, vh = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = u @ vh
    return rotation


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling first to avoid overflow. Zero rows stay zero."""
    eps = np.finfo(np.float64).smallest_subnormal
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=eps)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), eps)


def _generate_neighbours(
    unit_vectors: np.ndarray,
    sample: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Rotate each unit vector by arccos(`cosine`) in a random direction along which the sample varies."""
    left, right = sample[rng.integers(len(sample), size=(2, len(unit_vectors)))]
    directions = left - right + 1e-6 * rng.standard_normal(unit_vectors.shape)
    directions -= unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * normalise_rows(directions)


def _estimate_num_tables(collision_probs: np.ndarray, max_miss_rate: float) -> int:
    """Estimate the table count needed to meet `max_miss_rate`, given each pair's per-table collision probability."""
    num_tables = max(
        ceil(
            log(max_miss_rate)
            / np.log1p(-np.clip(collision_probs.mean(), 1e-9, 1 - 1e-9))
        ),
        1,
    )
    while (
        num_tables <= _MAX_TABLES
        and ((1 - collision_probs) ** num_tables).mean() > max_miss_rate
    ):
        num_tables += 1
    return num_tables
