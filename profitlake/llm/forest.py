"""Groups that merge as links are found, keeping only the links that merged them."""

from __future__ import annotations

import numpy as np


class Groups:
    """Items 0 to n-1, at first each a group of its own."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, item: int, others: np.ndarray) -> np.ndarray:
        """Merge the groups of ``others`` into the item's; return one of ``others`` for each."""
        own, labels = self.label[item], self.label[others]
        new, first = np.unique(labels[labels != own], return_index=True)
        chosen = others[labels != own][first]
        if len(new) > 8:
            self.label[np.isin(self.label, new)] = own
        else:
            for label in new:
                self.label[self.label == label] = own
        return chosen
