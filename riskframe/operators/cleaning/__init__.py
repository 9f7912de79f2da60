"""Data profiling and cleaning.

Each ``fit_*`` function fits on one table and returns a step whose ``transform`` applies the fitted
parameters to any table, so new applicants are preprocessed exactly like the training rows. By default
a step uses every column of a supported type except ids and the label; requested columns of other types
are skipped. NaN and infinite values are treated as missing.
"""

from riskframe.operators.cleaning.categories import fit_encoding, fit_rare_grouping
from riskframe.operators.cleaning.chain import Cleaner, CleanerModel
from riskframe.operators.cleaning.imputation import fit_imputation
from riskframe.operators.cleaning.outliers import find_anomalies, fit_outlier_treatment
from riskframe.operators.cleaning.profiling import column_profile, missing_value_summary
from riskframe.operators.cleaning.scaling import fit_binarization, fit_scaling

__all__ = [
    "Cleaner",
    "CleanerModel",
    "column_profile",
    "find_anomalies",
    "fit_binarization",
    "fit_encoding",
    "fit_imputation",
    "fit_outlier_treatment",
    "fit_rare_grouping",
    "fit_scaling",
    "missing_value_summary",
]
