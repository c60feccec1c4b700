"""Reading and writing the engine's tables, topics and external databases."""
