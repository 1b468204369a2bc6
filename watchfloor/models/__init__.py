"""Machine learning models: triage outcome classifiers, an isolation forest and a volume forecast."""
