"""Named queries over the domain tables; each takes (spark, folder) and returns a DataFrame."""
