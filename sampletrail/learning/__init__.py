"""ML models trained on warehouse data. Each takes a SparkSession and a built warehouse or an export directory.

Predictive models are trained on historical data, evaluated on the following months, and log the evaluation score.
"""
