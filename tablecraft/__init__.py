"""tablecraft: DataFrame operators, sources and jobs for reporting, cleaning,
profiling, graph loading, text features and model evaluation on Spark."""

__version__ = "0.1.0"
