"""`pyspark.ml` stages for feature engineering, preprocessing and survival models.

The stages compose with each other and with any other `Pipeline` stage, and support hyperparameter
tuning and pipeline persistence. Between stages, `features` uses the library's sparse vector format.
"""

__all__ = []
