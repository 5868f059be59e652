"""The exchange algorithm for word clustering (Kneser and Ney, 1993).

With ``f(x) = x log x``, the log-likelihood of a class bigram model is, up to a constant, the sum of
``f`` over the class bigram counts minus twice its sum over the class counts. Each word is removed
from its class and reassigned to the class with the largest gain. The last class is reserved for the
end-of-text token and is never assigned to a word.
"""

import numpy as np

RARE_CLASS = 0
MAX_SWEEPS = 8


def best_classes(
    class_bigrams: np.ndarray,
    assignments: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the best class for each word, holding all other assignments fixed.

    ``class_bigrams`` holds counts under the current ``assignments``. For each word, ``left_counts``
    and ``right_counts`` count its neighbours by class, and ``self_loops`` how often it follows itself.
    """
    words = np.arange(len(assignments))
    gain = _side_gain(class_bigrams, assignments, left_counts, right_counts, self_loops)
    gain += _side_gain(
        class_bigrams.T, assignments, right_counts, left_counts, self_loops
    )

    # Correct the same-class bigram term: each side counted it without the other side or self-loops.
    diagonal = np.tile(np.diagonal(class_bigrams), (len(assignments), 1))
    diagonal[words, assignments] -= (
        left_counts[words, assignments] + right_counts[words, assignments] + self_loops
    )
    word_ids, targets = np.nonzero(
        (left_counts > 0) & (right_counts > 0) | (self_loops > 0)[:, None]
    )
    diagonal = diagonal[word_ids, targets]
    left = left_counts[word_ids, targets]
    right = right_counts[word_ids, targets]
    joint_term = _x_log_x(diagonal + left + right + self_loops[word_ids]) + _x_log_x(
        diagonal
    )
    gain[word_ids, targets] += (
        joint_term - _x_log_x(diagonal + left) - _x_log_x(diagonal + right)
    )

    word_counts = left_counts.sum(axis=1) + self_loops
    class_counts = np.tile(class_bigrams.sum(axis=0), (len(assignments), 1))
    class_counts[words, assignments] -= word_counts
    gain -= 2 * (_x_log_x(class_counts + word_counts[:, None]) - _x_log_x(class_counts))
    return gain[:, :-1].argmax(axis=1)


def cluster_common_words(
    bigrams: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign words one at a time; return their class assignments and the class bigram counts.

    Stops on convergence or after ``MAX_SWEEPS`` passes. The last two rows and columns of
    ``bigrams`` represent all rarer words and the end-of-text token.
    """
    assignments = np.append(
        1 + np.arange(len(bigrams) - 2) % (num_classes - 1), [RARE_CLASS, num_classes]
    )
    membership = np.eye(num_classes + 1)[assignments]
    class_bigrams = membership.T @ bigrams @ membership
    self_loops = np.diagonal(bigrams)
    following = bigrams - np.diag(self_loops)
    preceding = following.T.copy()
    for _ in range(MAX_SWEEPS):
        previous_assignments = assignments.copy()
        for word in range(len(bigrams) - 2):
            left_counts = np.bincount(assignments, preceding[word], num_classes + 1)
            right_counts = np.bincount(assignments, following[word], num_classes + 1)
            best_class = best_classes(
                class_bigrams,
                assignments[[word]],
                left_counts[None],
                right_counts[None],
                self_loops[[word]],
            )[0]
            for class_id, sign in ((assignments[word], -1), (best_class, 1)):
                class_bigrams[:, class_id] += sign * left_counts
                class_bigrams[class_id] += sign * right_counts
                class_bigrams[class_id, class_id] += sign * self_loops[word]
            assignments[word] = best_class
        if np.array_equal(assignments, previous_assignments):
            break
    return assignments, class_bigrams


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _side_gain(
    class_bigrams: np.ndarray,
    assignments: np.ndarray,
    context_counts: np.ndarray,
    opposite_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain per word and target class from one side of its context."""
    word_ids, context_classes = np.nonzero(context_counts)
    counts = context_counts[word_ids, context_classes]
    base_counts = class_bigrams[context_classes]
    is_same_class = context_classes == assignments[word_ids]
    base_counts[is_same_class] -= opposite_counts[word_ids[is_same_class]]
    base_counts[np.arange(len(word_ids)), assignments[word_ids]] -= (
        counts + is_same_class * self_loops[word_ids]
    )
    gain = np.zeros(context_counts.shape)
    unique_word_ids, starts = np.unique(word_ids, return_index=True)
    gain[unique_word_ids] = np.add.reduceat(
        _x_log_x(base_counts + counts[:, None]) - _x_log_x(base_counts), starts
    )
    return gain
