"""Models trained on the data lake: segments, scenes, recommendations, completion and demand."""
