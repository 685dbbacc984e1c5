"""Exchange clustering for class bigram models (Kneser and Ney, 1993).

Each unit is reassigned in turn to the class that maximizes the likelihood of the training text,
until convergence. Up to a constant, the log likelihood is the sum of `n log n` over the class
bigram counts, minus twice the same sum over the class unigram counts.
"""

import numpy as np


def exchange_classes(bigrams: np.ndarray, classes: int, max_sweeps: int) -> np.ndarray:
    """Return the class assignment of each unit, given a matrix of unit bigram counts.

    Class 0 is reserved for unit 0, the end-of-text marker. Other units get classes 1 to `classes`.
    """
    unit_counts = bigrams.sum(axis=1)
    active_units = [
        unit
        for unit in np.argsort(-unit_counts, kind="stable")
        if unit and unit_counts[unit]
    ]
    labels = np.minimum(np.arange(len(unit_counts)), 1)
    labels[active_units] = 1 + np.arange(len(active_units)) % classes
    class_bigrams = count_class_bigrams(bigrams, labels, classes + 1)

    for _ in range(max_sweeps):
        previous_labels = labels.copy()
        for unit in active_units:
            outgoing = np.bincount(labels, bigrams[unit], len(class_bigrams))
            incoming = np.bincount(labels, bigrams[:, unit], len(class_bigrams))
            labels[unit] = reassign_unit(
                class_bigrams, labels[unit], outgoing, incoming, bigrams[unit, unit]
            )
        if (labels == previous_labels).all():
            break
    return labels


def count_class_bigrams(
    bigrams: np.ndarray, labels: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    class_bigrams = np.zeros((n_classes, n_classes))
    for unit, successor_counts in enumerate(bigrams):
        class_bigrams[labels[unit]] += np.bincount(labels, successor_counts, n_classes)
    return class_bigrams


def reassign_unit(
    class_bigrams: np.ndarray,
    old_class: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: int,
) -> int:
    """Move a unit from `old_class` to the class with the highest likelihood gain and return it.

    `outgoing` and `incoming` count the unit's successors and predecessors by class, and `self_loops`
    is the number of times it follows itself. `class_bigrams` is updated in place.
    """
    unit_count, outgoing, incoming = outgoing.sum(), outgoing.copy(), incoming.copy()
    outgoing[old_class] -= self_loops
    incoming[old_class] -= self_loops

    def update_counts(target: int, sign: int) -> None:
        class_bigrams[target] += sign * outgoing
        class_bigrams[:, target] += sign * incoming
        class_bigrams[target, target] += sign * self_loops

    update_counts(old_class, -1)
    baseline = _n_log_n(class_bigrams)
    diagonal = class_bigrams.diagonal()
    totals = class_bigrams.sum(axis=1) + incoming
    gains = (_n_log_n(class_bigrams + outgoing) - baseline).sum(axis=1)
    gains += (_n_log_n(class_bigrams + incoming[:, None]) - baseline).sum(axis=0)
    # Correct the diagonal terms: the row and column sums each applied only part of the update.
    gains += _n_log_n(diagonal + outgoing + incoming + self_loops) + _n_log_n(diagonal)
    gains -= _n_log_n(diagonal + outgoing) + _n_log_n(diagonal + incoming)
    gains -= 2 * (_n_log_n(totals + unit_count) - _n_log_n(totals))

    best_class = 1 + int(gains[1:].argmax())
    new_class = best_class if gains[best_class] > gains[old_class] else int(old_class)
    update_counts(new_class, +1)
    return new_class


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
