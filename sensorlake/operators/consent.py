"""Consent predicates.

Consent is only a null test on the research-consent time: ``0``, dates after
the readings and dates before registration all count as consent, and public
sharing consent is never looked at. The predicates are ``Column`` expressions,
so Catalyst pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

RESEARCH_CONSENT = "shareWithResearchAsOfDate"


def has_consent(df: DataFrame, column: str = RESEARCH_CONSENT) -> Column:
    return df[column].isNotNull()


def with_consent(df: DataFrame, column: str = RESEARCH_CONSENT) -> DataFrame:
    """Rows whose consent column is not null; repeats and versions stay."""
    return df.where(has_consent(df, column))


def without_consent(df: DataFrame, column: str = RESEARCH_CONSENT) -> DataFrame:
    """The complement of :func:`with_consent`, for auditing."""
    return df.where(df[column].isNull())


def with_zero_consent(df: DataFrame, column: str = RESEARCH_CONSENT) -> DataFrame:
    """Rows whose consent time is exactly 0, which the null test admits."""
    return df.where(df[column] == 0)
