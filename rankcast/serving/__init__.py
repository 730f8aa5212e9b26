"""Model serving: score JSON requests, web-form entries and upcoming starting grids with a saved model."""
