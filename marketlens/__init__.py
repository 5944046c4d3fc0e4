"""marketlens: Spark jobs for screening marketplace listings for counterfeits.

Cleaning and feature building for listing tables, reusable fitted scalers and target encoders,
image and text preparation for models, scoring, evaluation metrics and training-run reports, all
as DataFrame operators that Spark partitions and shuffles.
"""

__version__ = "0.1.0"
