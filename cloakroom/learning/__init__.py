"""Models trained on customer data and manually reviewed examples."""
