"""Table operators: each takes DataFrames and returns a DataFrame, batch or streaming alike."""
