"""DataFrame transforms over the message log, the pane archive, the orders table and reports."""
