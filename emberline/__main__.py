from emberline.cli import main

main()
