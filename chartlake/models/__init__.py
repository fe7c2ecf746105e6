"""Machine learning models. Feature engineering and fitting run in Spark; only fixed-size summaries are collected to the driver."""
