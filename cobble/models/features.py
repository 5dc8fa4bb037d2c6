"""Feature stages fitted on training rows only.

Category columns are indexed by descending frequency (ties by ascending text)
and one-hot encoded with one slot per training value; NULL and values unseen
in training get all zeros. Numeric columns are divided by their training
sample standard deviation without centring (a zero deviation gives 0).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler


def category_stages(cols: list[str], suffix_index: str = "_idx", suffix_vec: str = "_vec") -> list:
    """Index and one-hot stages for ``cols``; outputs ``<col>_vec``."""
    if not cols:
        return []
    idx = [c + suffix_index for c in cols]
    indexer = StringIndexer(inputCols=cols, outputCols=idx, handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    # The indexer reserves index k (after the k training values) for NULL and
    # unseen values; dropping the last slot turns exactly that index into zeros.
    encoder = OneHotEncoder(inputCols=idx, outputCols=[c + suffix_vec for c in cols], dropLast=True)
    return [indexer, encoder]


def scaled_stages(cols: list[str], out: str = "numeric_scaled") -> list:
    """Assemble ``cols`` and divide each by its training sample deviation."""
    assembler = VectorAssembler(inputCols=cols, outputCol=out + "_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol=out + "_raw", outputCol=out, withMean=False, withStd=True)
    return [assembler, scaler]


def feature_pipeline(categorical: list[str], numeric: list[str], out: str = "features",
                     numeric_first: bool = False) -> Pipeline:
    """Categories one-hot and numbers scaled, concatenated into ``out``.

    The default order puts the category blocks first, then the scaled numbers.
    """
    stages = category_stages(categorical) + scaled_stages(numeric)
    blocks = [c + "_vec" for c in categorical]
    inputs = (["numeric_scaled"] + blocks) if numeric_first else (blocks + ["numeric_scaled"])
    stages.append(VectorAssembler(inputCols=inputs, outputCol=out))
    return Pipeline(stages=stages)


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted model (overwriting an earlier save at ``path``)."""
    model.write().overwrite().save(path)
    return path
