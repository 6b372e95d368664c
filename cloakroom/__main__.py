from cloakroom.cli import main

main()
