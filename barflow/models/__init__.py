"""Train and apply forecasting models. Spark groups and shuffles the rows; tasks run the linear algebra."""
