"""Binary classification metrics as expressions over the columns `tp`, `fp`, `fn` and `tn`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide


def is_binary_label(col_name: str) -> Column:
    """Check whether the column value is 0 or 1."""
    return col(col_name).isin(0.0, 1.0)


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


@dataclass(frozen=True)
class Confusion:
    """Binary confusion matrix counts and their derived metrics."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column

    @classmethod
    def of_columns(cls) -> "Confusion":
        return cls(col("tp"), col("fp"), col("fn"), col("tn"))

    def flipped(self) -> "Confusion":
        """Return the confusion matrix with class 0 as the positive class."""
        return Confusion(tp=self.tn, fp=self.fn, fn=self.fp, tn=self.tp)

    def total(self) -> Column:
        return self.tp + self.fp + self.fn + self.tn

    def accuracy(self) -> Column:
        return try_divide(self.tp + self.tn, self.total())

    def tpr(self) -> Column:
        """Return the true positive rate, or null if there are no positive labels."""
        return try_divide(self.tp, self.tp + self.fn)

    def fpr(self) -> Column:
        """Return the false positive rate, or null if there are no negative labels."""
        return try_divide(self.fp, self.fp + self.tn)

    def precision(self) -> Column:
        """Return precision, or 0 if there are no positive predictions."""
        return _divide_or_zero(self.tp, self.tp + self.fp)

    def recall(self) -> Column:
        """Return recall, or 0 if there are no positive labels."""
        return _divide_or_zero(self.tp, self.tp + self.fn)

    def f1(self) -> Column:
        """Return the F1 score, or 0 if there are no positive labels or predictions."""
        return _divide_or_zero(2 * self.tp, 2 * self.tp + self.fp + self.fn)

    def hard_label_auc(self) -> Column:
        """Return ROC AUC for hard predictions, using this matrix as the only operating point."""
        return (1 + self.tpr() - self.fpr()) / 2

    def weighted_f1(self) -> Column:
        return self._weighted(Confusion.f1)

    def weighted_precision(self) -> Column:
        return self._weighted(Confusion.precision)

    def weighted_tpr(self) -> Column:
        """Return support-weighted recall, which equals accuracy."""
        return self.accuracy()

    def weighted_fpr(self) -> Column:
        """Return the support-weighted FPR, or null if the labels contain only one class."""
        return self._weighted(Confusion.fpr)

    def _weighted(self, metric: Callable[["Confusion"], Column]) -> Column:
        """Average a metric over both classes, weighted by support."""
        positive, negative = (
            (cm.tp + cm.fn) * metric(cm) for cm in (self, self.flipped())
        )
        return try_divide(positive + negative, self.total())


SUMMARY_METRICS = {
    "accuracy": Confusion.accuracy,
    "weighted_f1": Confusion.weighted_f1,
    "weighted_precision": Confusion.weighted_precision,
    "weighted_tpr": Confusion.weighted_tpr,
    "weighted_fpr": Confusion.weighted_fpr,
}
