"""boxset: Spark DataFrame operators for curating, preparing, annotating and
evaluating object-detection datasets.

Every operator is a plain function that takes DataFrames (and parameters) and
returns a DataFrame. Operators never collect data or create sessions; jobs in
``boxset.plans`` wire them to Parquet tables and write their side outputs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
