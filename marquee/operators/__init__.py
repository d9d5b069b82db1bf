"""DataFrame -> DataFrame operators; they trigger no action unless stated."""
