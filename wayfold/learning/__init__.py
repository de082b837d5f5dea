"""Models trained on track data. Each job saves its model and reports to one target directory."""
