"""Machine learning models. Training is distributed, and any data collected to one node is bounded."""
