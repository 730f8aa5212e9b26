"""Confusion matrices and classification reports for binary classifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct, try_divide, when

from rankcast.functions.numbers import ratio_or_zero, total

CELLS = ["true_positives", "false_positives", "false_negatives", "true_negatives"]


def confusion_aggregates(
    prediction: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Return aggregate expressions for `CELLS`, given each row's prediction and positive and negative counts."""
    cases = [
        (prediction, positives),
        (prediction, negatives),
        (~prediction, positives),
        (~prediction, negatives),
    ]
    return [
        total(when(condition, count)).alias(cell)
        for cell, (condition, count) in zip(CELLS, cases)
    ]


def compute_confusion_matrix(
    df: DataFrame, keys: Sequence[str], prediction_col: str, label_col: str
) -> DataFrame:
    """Compute the four `CELLS` counts per group from a boolean prediction and a 0/1 label."""
    return df.groupBy(*keys).agg(
        *confusion_aggregates(col(prediction_col), col(label_col), 1 - col(label_col))
    )


def precision_recall_f(
    tp: Column, predicted_count: Column, support: Column, metric_names: Sequence[str]
) -> list[Column]:
    """Return precision, recall and F1 score for one class. Each is 0 if its denominator is zero."""
    ratios = [(tp, predicted_count), (tp, support), (2 * tp, predicted_count + support)]
    return [
        ratio_or_zero(*ratio).alias(name)
        for ratio, name in zip(ratios, metric_names, strict=True)
    ]


def positive_class_metrics(metric_names: Sequence[str]) -> list[Column]:
    """Return precision, recall and F-score for the positive class from the `CELLS` columns."""
    tp, fp, fn, _ = map(col, CELLS)
    return precision_recall_f(tp, tp + fp, tp + fn, metric_names)


def accuracy() -> Column:
    tp, fp, fn, tn = map(col, CELLS)
    return ratio_or_zero(tp + tn, tp + fp + fn + tn)


def classification_report(
    confusion_df: DataFrame, keys: Sequence[str], class_names: Sequence[str]
) -> DataFrame:
    """Expand each confusion matrix into rows for classes 0 and 1, with support, precision, recall and F-score."""
    tp, fp, fn, tn = map(col, CELLS)

    def build_class_row(
        name: str,
        true_positives: Column,
        false_positives: Column,
        false_negatives: Column,
    ) -> Column:
        support = true_positives + false_negatives
        predicted_count = true_positives + false_positives
        return struct(
            lit(name).alias("class_name"),
            support.alias("support"),
            predicted_count.alias("predicted"),
            *precision_recall_f(
                true_positives,
                predicted_count,
                support,
                ["class_precision", "class_recall", "f_score"],
            ),
        )

    negative_class, positive_class = class_names
    class_rows = array(
        build_class_row(negative_class, tn, fn, fp),
        build_class_row(positive_class, tp, fp, fn),
    )
    return confusion_df.select(*keys, inline(class_rows))


def summarize_report(report_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise a classification report in three rows per group: accuracy, macro and support-weighted averages."""
    metrics = {
        "mean_precision": "class_precision",
        "mean_recall": "class_recall",
        "mean_f_score": "f_score",
    }

    def weighted_avg(metric: str) -> Column:
        return try_divide(F.sum(col(metric) * col("support")), F.sum("support"))

    aggregators = {
        "accuracy": lambda _: weighted_avg("class_recall"),
        "macro avg": avg,
        "weighted avg": weighted_avg,
    }
    summary_rows = [
        struct(
            lit(kind).alias("total_kind"),
            *(aggregate(metric).alias(name) for name, metric in metrics.items()),
        )
        for kind, aggregate in aggregators.items()
    ]
    summary_df = report_df.groupBy(*keys).agg(
        array(summary_rows).alias("lines"), F.sum("support").alias("support")
    )
    return summary_df.select(*keys, inline("lines"), "support")
