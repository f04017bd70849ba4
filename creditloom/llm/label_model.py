"""Estimate the reliability of noisy voters without ground-truth labels (Dawid and Skene, 1979).

Each item has a latent class, good or bad, and votes are conditionally independent given that class.
Expectation-maximisation (EM) needs only the count of each vote pattern, so its cost does not depend on
the number of items.
"""

from dataclasses import dataclass

import numpy as np

REJECT, ABSTAIN, ACCEPT = VOTES = (-1, 0, 1)
BAD, GOOD = 0, 1

# The prior's pseudo-count is this fraction of the items plus a small constant. The prior identifies which class
# is the good one, and prevents an all-good or all-bad dataset from being split into two classes.
_BELIEF_SHARE, _BELIEF_ITEMS = 0.01, 10
_INITIAL_GOOD_PRIOR = 0.8
# Probabilities of (reject, abstain, accept), for a bad item and for a good item.
_INITIAL_TWO_SIDED_PROBS = ((0.3, 0.3, 0.4), (0.005, 0.195, 0.8))
_INITIAL_REJECT_ONLY_PROBS = ((0.3, 0.7, 1e-9), (0.005, 0.995, 1e-9))


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model.

    ``chances[voter, label, vote + 1]`` is the probability of a vote given the true label, ``BAD`` or ``GOOD``.
    """

    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        can_accept: list[bool],
        max_iter: int = 200,
        tolerance: float = 1e-9,
    ) -> "LabelModel":
        """Fit the model with EM. ``votes`` has one column per voter, and ``counts`` gives each row's frequency."""
        prior_probs = np.array(
            [
                _INITIAL_TWO_SIDED_PROBS if accepts else _INITIAL_REJECT_ONLY_PROBS
                for accepts in can_accept
            ]
        )
        prior_weight = _BELIEF_ITEMS + _BELIEF_SHARE * counts.sum()
        one_hot = votes[:, :, None] == np.array(VOTES)
        model = cls(_INITIAL_GOOD_PRIOR, prior_probs)
        for _ in range(max_iter):
            good_counts = counts * model.posterior(votes)
            vote_counts = (
                np.einsum(
                    "tp,pvo->vto",
                    np.stack([counts - good_counts, good_counts]),
                    one_hot,
                )
                + prior_weight * prior_probs
            )
            good_share = (good_counts.sum() + prior_weight * _INITIAL_GOOD_PRIOR) / (
                counts.sum() + prior_weight
            )
            prev_model = model
            model = cls(
                float(good_share), vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            if np.abs(model.chances - prev_model.chances).max() < tolerance:
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def weights(self) -> np.ndarray:
        """Log-likelihood ratios: ``weights[voter, vote + 1]`` is added to the log odds that an item is good."""
        return np.log(self.chances[:, GOOD] / self.chances[:, BAD])

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each voter, excluding abstentions."""
        joint_probs = self.chances * np.array(
            [[1 - self.good_share], [self.good_share]]
        )
        p_correct = joint_probs[:, BAD, REJECT + 1] + joint_probs[:, GOOD, ACCEPT + 1]
        p_incorrect = joint_probs[:, GOOD, REJECT + 1] + joint_probs[:, BAD, ACCEPT + 1]
        return p_correct / (p_correct + p_incorrect)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the item is good for each row of votes."""
        log_odds = self.prior_log_odds + self.weights[
            np.arange(votes.shape[1]), votes + 1
        ].sum(axis=1)
        return 1 / (1 + np.exp(-log_odds))
