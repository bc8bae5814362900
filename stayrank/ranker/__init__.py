"""LambdaMART on Spark: training, scoring, evaluation and tuning."""
