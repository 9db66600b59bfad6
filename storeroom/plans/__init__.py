"""Models, reports and checks composed from the operators, and runnable jobs."""
