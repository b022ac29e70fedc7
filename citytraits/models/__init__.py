"""Models trained on scores and text. Spark aggregates the user data; solvers only see fixed-size summaries."""
