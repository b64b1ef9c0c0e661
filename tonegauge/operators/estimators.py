"""Text cleaning and toxicity classification stages for a ``pyspark.ml.Pipeline``."""

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegauge.functions.cleaning import clean_text
from tonegauge.functions.metrics import predict_label
from tonegauge.operators.bayes import ALPHA, fit_classifier
from tonegauge.operators.frames import with_unique_id
from tonegauge.operators.models import NaiveBayesModel
from tonegauge.operators.scoring import Scorer
from tonegauge.operators.term_blocks import pack_texts
from tonegauge.operators.tfidf import tokenize_documents

_ROW = "_row_no"


class TextCleaner(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Transformer that adds a normalized copy of a text column."""

    def __init__(self, inputCol: str = "comment_text", outputCol: str = "clean_text"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), clean_text(self.getInputCol()))


class ToxicityClassifier(
    Estimator, HasInputCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator combining cleaning, TF-IDF and Naive Bayes, fit on raw text and a 0/1 label."""

    alpha = Param(
        Params._dummy(), "alpha", "additive smoothing", TypeConverters.toFloat
    )

    def __init__(
        self,
        inputCol: str = "comment_text",
        labelCol: str = "label",
        alpha: float = ALPHA,
    ):
        super().__init__()
        self._set(inputCol=inputCol, labelCol=labelCol, alpha=alpha)

    def _fit(self, dataset: DataFrame) -> "ToxicityClassifierModel":
        text_col = self.getInputCol()
        label_col = self.getLabelCol()
        documents = tokenize_documents(dataset, text_col, label_col)
        model = fit_classifier(
            documents, F.col(label_col), self.getOrDefault(self.alpha)
        )
        return ToxicityClassifierModel(model, text_col)


class ToxicityClassifierModel(Model, HasInputCol, MLReadable, MLWritable):
    """Fitted model that scores raw text, adding ``probability`` and ``prediction`` columns.

    Cleaning, vocabulary and weights are saved together, standalone or within a ``PipelineModel``.
    """

    def __init__(self, model: NaiveBayesModel, inputCol: str = "comment_text"):
        super().__init__()
        self.model = model
        self._set(inputCol=inputCol)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed = with_unique_id(dataset, _ROW)
        blocks = pack_texts(
            indexed.select(_ROW, F.col(self.getInputCol()).alias("text")), "text"
        )
        scored = Scorer.of(self.model).score_blocks(blocks, _ROW)
        scores = scored.select(_ROW, F.col("probabilities")[0].alias("probability"))
        return indexed.join(
            scores.withColumn("prediction", predict_label()), _ROW
        ).drop(_ROW)


class _ModelWriter(MLWriter):
    def __init__(self, stage: ToxicityClassifierModel):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        model = self._stage.model
        model.terms.write.parquet(f"{path}/terms")
        priors = {"log_priors": [model.log_prior_0, model.log_prior_1]}
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession, priors)


class _ModelReader(MLReader):
    def load(self, path: str) -> ToxicityClassifierModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        terms = self.sparkSession.read.parquet(f"{path}/terms")
        stage = ToxicityClassifierModel(NaiveBayesModel(terms, *metadata["log_priors"]))
        DefaultParamsReader.getAndSetParams(stage._resetUid(metadata["uid"]), metadata)
        return stage
