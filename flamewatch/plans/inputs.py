"""Input tables in a data directory, and the derived datasets shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flamewatch.operators.cleaning import NUM_FEATURES, TextCleaner
from flamewatch.operators.features import with_tfidf
from flamewatch.operators.lexicon import build_lexicon
from flamewatch.operators.logistic import LogisticModels
from flamewatch.operators.trees import TreeModels
from flamewatch.sources.storage import Folder, signature
from flamewatch.sources.tables import (
    SCHEMAS,
    read_table,
    repartition_small_input,
    table_path,
)


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables declared in ``flamewatch.sources.tables``. Only the tables a job uses need to exist."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str = "talk_comments") -> DataFrame:
        """Read a table as stored. Defaults to the labeled corpus."""
        return read_table(self.spark, self.data_dir, name)

    def texts(self, name: str = "talk_comments") -> DataFrame:
        """Read a table, repartitioning small inputs to parallelize text processing."""
        return repartition_small_input(self.table(name), self._folder(name))

    def output(self, job: str, path: str | None) -> Folder:
        """Return a job's output folder: ``path`` if given, else a new one. ``path`` must not contain other results."""
        if path is None:
            return Folder.fresh(self.spark, job)
        return Folder(self.spark, path).claim(job=job, data=self.signature(*SCHEMAS))

    def signature(self, *names: str) -> tuple:
        """Return a fingerprint of the given tables' files, so that a rerun can detect changed inputs."""
        return signature(
            self.spark, [self._folder(name).path for name in names if self.has(name)]
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the data directory."""
        return self._folder(name).exists()

    def terms(self) -> DataFrame:
        """Return the labeled corpus with its cleaned ``terms``."""
        return self.cleaner.with_terms(self.texts())

    def counts(self, num_features: int = NUM_FEATURES) -> DataFrame:
        """Return the labeled corpus with its term ``counts`` per hash bucket."""
        return self.cleaner.with_counts(self.texts(), num_features=num_features)

    def features(self, *columns: str) -> DataFrame:
        """Return the labeled corpus's ``comment_id`` and ``columns``, with ``counts`` and TF-IDF ``features``."""
        return with_tfidf(self.counts().select("comment_id", *columns, "counts"))

    def new_comments(self) -> DataFrame:
        """Return the deduplicated ``(comment_id, comment_text)`` rows of the feed."""
        return (
            self.table("comment_feed").select("comment_id", "comment_text").distinct()
        )

    def lexicon(self) -> DataFrame:
        """Build the lemma lexicon from the base and irregular noun lists."""
        return build_lexicon(self.table("base_nouns"), self.table("irregular_nouns"))

    @cached_property
    def cleaner(self) -> TextCleaner:
        """The text cleaner built from this directory's stop words and noun lists."""
        return TextCleaner(self.table("stop_words"), self.lexicon())

    def corpus_cleaner(self, folder: Folder) -> TextCleaner:
        """Build a cleaner from the labeled corpus instead of the noun lists, saving its lexicon to ``folder``."""
        base_cleaner = TextCleaner(
            self.table("stop_words"), TextCleaner.english(self.spark).lexicon
        )
        return base_cleaner.with_lexicon_of(self.texts(), folder)

    @cached_property
    def deployed_logistic(self) -> LogisticModels:
        """The deployed logistic regression models."""
        return LogisticModels.from_deployed(self.table("deployed_logistic"))

    @cached_property
    def deployed_trees(self) -> TreeModels:
        """The deployed decision tree models."""
        return TreeModels.from_deployed(self.table("deployed_trees"))

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, table_path(self.data_dir, name))
